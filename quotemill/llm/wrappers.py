"""Main-text extraction by wrapper induction.

Pages on the same host share a few templates. Their DOM trees are merged incrementally into a
wrapper using simple tree matching (Yang, 1991). Text that is constant at a wrapper node is treated
as template text. The main content is the subtree that holds most of the variable text, plus any
variable prose in its siblings. This finds the article even on a page where it is shorter than the
ads.

Large hosts are salted into cohorts of bounded size. Each cohort induces a wrapper from all of its
pages, so every page is shuffled and parsed once, and no single host overloads a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import join_summary, text_or_empty
from quotemill.llm.html_trees import PROSE_TAGS, Element, Text, parse_page
from quotemill.llm.lots import with_random_key
from quotemill.session import materialize, task_count

COHORT_PAGES = 128
COHORT_BYTES = 8 << 20
TASK_BYTES = 8 << 20
# Siblings are matched individually up to these limits, then collapsed into one repeated field.
MIN_SIMILAR_SIBLINGS = 8
ALL_SIBLINGS = 64
# Ratio at which text counts as template, a node as a menu, or a leaf node as the main content.
CONSENSUS_THRESHOLD = 0.8
HOST_PATTERN = r"^\s*(?:[^:/?#]+://)?(?:[^/?#@]*@)?([^:/?#]*)"


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one line per block) for each row.

    Character references are decoded and whitespace is collapsed. Null, empty or boilerplate-only
    HTML produces empty text. Pages without a URL are grouped under one host. Duplicate pages count
    once, and a host's only page is extracted using its own structure. Rows with the same ID and
    URL are distributed across cohorts like any others. Other columns are ignored, and empty input
    produces empty output.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)).alias(
        "host"
    )
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    host_pages = pages.select("page_id", "url", html, host)
    html_bytes = F.sum(F.octet_length("html"))
    cohorts_needed = F.greatest(F.count("*") / cohort_pages, html_bytes / COHORT_BYTES)
    host_stats = materialize(
        host_pages.groupBy("host").agg(
            html_bytes.alias("size"), F.ceil(cohorts_needed).alias("n")
        )
    )
    salted_pages = with_random_key(host_pages, "lot", ["page_id", "url"], "html")
    cohort = F.pmod("lot", F.coalesce("n", F.lit(1)))
    # Size partitions explicitly: parsing costs far more per byte than typical post-shuffle work.
    num_partitions = math.ceil(
        (host_stats.agg(F.sum("size")).first()[0] or 0) / TASK_BYTES
    )

    def extract_cohort(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("page_id", "url", "html")]
        )
        texts = pa.array(
            extract_cohort_texts(table["html"].to_pylist()), table["html"].type
        )
        return table.select(["page_id", "url"]).append_column("text", texts)

    return (
        join_summary(
            salted_pages, host_stats.filter("n > 1").select("host", "n"), "host", "left"
        )
        .withColumn("cohort", cohort)
        .repartition(
            max(num_partitions, task_count(pages.sparkSession)), "host", "cohort"
        )
        .groupBy("host", "cohort")
        .applyInArrow(
            extract_cohort,
            host_pages.select("page_id", "url", F.col("html").alias("text")).schema,
        )
    )


def extract_cohort_texts(pages: list[str]) -> list[str]:
    """Induce a wrapper from the deduplicated pages and use it to extract each page's text."""
    wrapper, unique_trees = Wrapper(), {}
    trees = [
        unique_trees.setdefault(tuple(tree.texts()), tree)
        for tree in map(parse_page, pages)
    ]
    for tree in unique_trees.values():
        wrapper.add(tree)
    wrapper.root.settle()
    return ["\n".join(wrapper.extract(tree)) for tree in trees]


@dataclass(eq=False)
class CollapsedTree:
    """A DOM tree with repeated siblings, such as paragraphs, collapsed into a single node."""

    label: str
    members: list[Element]
    children: list[CollapsedTree]

    @classmethod
    def of(cls, label: str, members: list[Element]) -> CollapsedTree:
        """Build a collapsed tree from one element or a group of repeated elements."""
        children = [child for member in members for child in member.elements()]
        label_counts = Counter(child.label for child in children)
        groups = {}
        for index, child in enumerate(children):
            if len(label_counts) > ALL_SIBLINGS:
                key = child.tag, None
            else:
                # Layout elements labeled by tag alone can only be distinguished by position.
                is_positional = (
                    child.label == child.tag
                    and child.tag not in PROSE_TAGS
                    and len(members) == 1
                )
                key = child.label, (
                    index
                    if is_positional
                    and label_counts[child.label] <= MIN_SIMILAR_SIBLINGS
                    else None
                )
            groups.setdefault(key, []).append(child)
        return cls(
            label, members, [cls.of(name, group) for (name, _), group in groups.items()]
        )


@dataclass(eq=False)
class WrapperNode:
    """A wrapper node with text statistics for the page elements aligned to it."""

    label: str
    children: list[WrapperNode] = field(default_factory=list)
    pages: int = 0
    elements: int = 0
    texts: Counter[Text] = field(default_factory=Counter)
    template: set[Text] = field(default_factory=set)
    characters: int = 0
    linked: int = 0
    weight: float = 0.0

    @property
    def tag(self) -> str:
        """The HTML tag of the elements aligned to this node."""
        return self.label.partition(".")[0]

    def settle(self) -> None:
        """Detect template text and compute ``weight``, the mean variable non-link text per element.

        Paragraphs are summed. Repeated containers, such as user comments, are averaged.
        """
        recurring = {text: count for text, count in self.texts.items() if count > 1}
        if self.texts.total() > self.pages:
            min_count = max(3, CONSENSUS_THRESHOLD * self.pages)
            self.template = {
                text for text, count in recurring.items() if count >= min_count
            }
        elif sum(recurring.values()) >= CONSENSUS_THRESHOLD * self.texts.total():
            self.template = set(recurring)
        for text, count in self.texts.items():
            self.characters += count * len(text.text)
            self.linked += count * text.linked
            self.weight += (
                (text not in self.template) * count * (len(text.text) - text.linked)
            )
        for child in self.children:
            child.settle()
            self.characters += child.characters
            self.linked += child.linked
            is_additive = child.tag in PROSE_TAGS or not child.children
            self.weight += child.weight * (
                child.elements if is_additive else child.pages
            )
        self.weight /= self.elements

    def is_thread(self) -> bool:
        """Return whether all variable non-heading text is in repeated containers, e.g. comments."""
        if self.elements > self.pages:
            return self.tag in ("div", "article") and bool(self.children)
        variable_children = [
            c for c in self.children if c.weight and c.tag not in ("h2", "h3", "h4")
        ]
        only_children_vary = bool(variable_children) and self.template.issuperset(
            self.texts
        )
        return only_children_vary and all(
            child.is_thread() for child in variable_children
        )


class Wrapper:
    """An extraction template built by merging the DOM trees of a set of pages."""

    def __init__(self) -> None:
        self.root = WrapperNode("html")
        self._slots: dict[Element, WrapperNode] = {}

    def add(self, page: Element) -> None:
        """Merge a page into the wrapper, inserting new nodes where its elements have no match."""
        tree = CollapsedTree.of(page.label, [page])
        self._absorb(self.root, tree, simple_tree_matching(self.root, tree)[1])

    def extract(self, page: Element) -> Iterator[str]:
        """Yield the headline and variable main-content text of a previously added page."""
        parts = list(self._content(page))
        containers = [part for part in parts if isinstance(part, Element)]
        if not any(
            element.tag == "h1"
            for container in containers
            for element in container.walk()
        ):
            preceding = takewhile(
                lambda element: element is not containers[0], page.walk()
            )
            headlines = [
                e for e in preceding if e.tag == "h1" and self._slots[e].weight
            ]
            yield from self._varying(headlines[-1]) if headlines else ()
        for part in parts:
            yield from (
                self._varying(part) if isinstance(part, Element) else (part.text,)
            )

    def _absorb(self, node: WrapperNode, tree: CollapsedTree, matches: dict) -> None:
        node.pages, node.elements = node.pages + 1, node.elements + len(tree.members)
        node.texts.update(
            {c for m in tree.members for c in m.children if isinstance(c, Text)}
        )
        self._slots.update(dict.fromkeys(tree.members, node))
        index = 0
        for child in tree.children:
            if child not in matches:
                node.children.insert(index, WrapperNode(child.label))
            child_node, child_matches = matches.get(child) or (node.children[index], {})
            self._absorb(child_node, child, child_matches)
            index = node.children.index(child_node, index) + 1

    def _content(self, parent: Element) -> Iterator[Element | Text]:
        """Yield the main content container and its variable prose siblings in document order."""
        main_child = self._narrowed(parent)
        if main_child is None:
            yield parent
            return
        main_tags = {element.tag for element in main_child.walk()}
        follows_main = False
        # Skip siblings when semantic markup (<article> or <main>) identifies the content.
        for child in (
            [main_child] if main_tags & {"article", "main"} else parent.children
        ):
            if child is main_child:
                follows_main = True
                yield from self._content(main_child)
            elif isinstance(child, Text):
                if child not in self._slots[parent].template and child.linked < len(
                    child.text
                ):
                    yield child
            elif self._continues(child, parent, follows_main, "h1" in main_tags):
                yield child

    def _continues(
        self,
        sibling: Element,
        parent: Element,
        follows_main: bool,
        main_has_headline: bool,
    ) -> bool:
        """Return whether a sibling of the main container is part of the article.

        Excludes template text, menus and trailing comment threads. A container with one short text
        block is also excluded if the main container has the headline, or if it follows the main
        container and has a nested ``div``, as a single user comment would.
        """
        node = self._slots[sibling]
        if (
            not node.weight
            or self._is_menu(sibling)
            or (follows_main and node.is_thread())
        ):
            return False
        if sibling.tag in PROSE_TAGS or sibling.tag in ("section", "table"):
            return True
        is_separate = main_has_headline or (
            follows_main and any(child.tag == "div" for child in sibling.elements())
        )
        is_short = node.weight < (1 - CONSENSUS_THRESHOLD) * self._slots[parent].weight
        return not (is_separate and is_short and len(list(self._varying(sibling))) == 1)

    def _narrowed(self, parent: Element) -> Element | None:
        """Return the child that holds most of the content, or ``None`` if there is none."""
        child_nodes = {child: self._slots[child] for child in parent.elements()}
        node_counts = Counter(child_nodes.values())
        containers = [
            c
            for c, node in child_nodes.items()
            if c.tag not in PROSE_TAGS and node_counts[node] == 1
        ]
        if parent.tag == "article":
            return None
        total_weight = self._slots[parent].weight
        containers.sort(key=lambda container: -child_nodes[container].weight)
        for container in containers:
            tags = {element.tag for element in container.walk()}
            if tags & {"article", "main"} and (
                "h1" in tags or 4 * child_nodes[container].weight >= total_weight
            ):
                return container
        paragraph_weight = sum(
            node.weight for child, node in child_nodes.items() if child.tag == "p"
        )
        if (
            not containers
            or paragraph_weight > (1 - CONSENSUS_THRESHOLD) * total_weight
        ):
            return None
        top_node = child_nodes[containers[0]]
        threshold = 0.5 if top_node.children else CONSENSUS_THRESHOLD
        return containers[0] if top_node.weight > threshold * total_weight else None

    def _varying(self, element: Element) -> Iterator[str]:
        for child in element.children:
            if isinstance(child, Text):
                yield from (
                    () if child in self._slots[element].template else (child.text,)
                )
            elif not self._is_menu(child):
                yield from self._varying(child)

    def _is_menu(self, element: Element) -> bool:
        node = self._slots[element]
        is_container = element.tag in ("div", "section", "ul", "ol")
        return is_container and node.linked > CONSENSUS_THRESHOLD * node.characters


def simple_tree_matching(node: WrapperNode, tree: CollapsedTree) -> tuple[int, dict]:
    """Return the size and mapping of the maximum tree matching that preserves order and depth.

    Each matched child of ``tree`` maps to its wrapper node and the mapping for its own children.
    """
    child_labels = {child.label for child in tree.children}
    candidates = [child for child in node.children if child.label in child_labels]
    prev_row: list[tuple[int, dict]] = [(1, {})] * (len(candidates) + 1)
    for child in tree.children:
        row = prev_row[:1]
        for candidate, (size, matches), without_child in zip(
            candidates, prev_row, prev_row[1:]
        ):
            row.append(row[-1] if row[-1][0] >= without_child[0] else without_child)
            if candidate.label == child.label:
                child_size, child_matches = simple_tree_matching(candidate, child)
                if size + child_size > row[-1][0]:
                    row[-1] = size + child_size, matches | {
                        child: (candidate, child_matches)
                    }
        prev_row = row
    return prev_row[-1]
