"""Extract the main text of web pages using wrapper induction.

Page outlines from the same host are aligned using simple tree matching (Yang, "Identifying Syntactic
Differences Between Two Programs", 1991) and merged into a wrapper: a tree of slots, each tracking the texts
found at that position across pages. Text that is constant within its slot is classified as template text.
The remaining slots are variable, and the article is the subtree containing most of their prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowledger.llm.batches import ship_library, iter_slices
from flowledger.llm.corpus import text_or_empty
from flowledger.llm.markup import HEADING_TAGS, Block
from flowledger.llm.outlines import Node, outline, serialise_outline, unpacked
from flowledger.llm.skew import HotKeys, salted_lookup
from flowledger.operators.joins import lookup
from flowledger.session import stage_to_parquet

# A text is constant if it appears in its slot on at least this fraction of the pages that populate the slot.
CONSTANT_SHARE = 0.9
# A page is a near-duplicate, ignored in template detection, if earlier pages contain this fraction of its text.
DUPLICATE_SHARE = 0.8
# A slot is a menu if its link density exceeds this threshold.
MENU_SHARE = 0.7
# Subtrees with a headline get this weight. Others need this fraction of their parent's prose to be the article.
HEADLINE_WEIGHT = 4
ARTICLE_SHARE = 2 / 3

PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre ul".split()
)

_BATCH_ROWS = 64
_SKETCH_SCHEMA = (
    "host string, page long, shape string, tree binary, "
    "entries array<struct<node: int, witnesses: int, text: long, chars: long, linked: long, own: long>>"
)
_OUTLINE_SCHEMA = (
    "page_id long, url string, host string, page long, shape string, outline binary"
)
_TREE_SCHEMA = "host string, shape string, tree binary"
_SLOT_SCHEMA = "host string, shape string, slots array<int>"
_TEXT_SCHEMA = "page_id long, url string, text string"


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return `page_id`, `url`, the article `text` (one block per line) and `n_chars` for each row of `pages`.

    One wrapper is built per host. Pages with the same shape share slots, so only one page per shape is aligned.
    Alignment runs in cohorts of `cohort_pages` up to twice that size, whose slots are then merged. Template
    text is detected from per-slot text counts across all of the host's pages. No task holds an entire host.
    `pages` is read twice so that only text hashes need to be stored, and must return the same rows both times.

    Null or empty `html` produces empty text. Pages whose `url` has no host are grouped as a single host.
    Near-duplicate pages do not count towards template detection, and duplicate rows are preserved in the output.
    If a page has no others to compare with, all its slots are treated as variable, and extraction relies on
    its markup and the location of its prose.
    """
    ship_library(pages.sparkSession)
    host = lower(
        regexp_extract(
            text_or_empty("url"),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)",
            1,
        )
    )
    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    rows = rows.withColumns({"host": host, "page": xxhash64("page_id", "url", "html")})
    if rows.rdd.getNumPartitions() < pages.sparkSession.sparkContext.defaultParallelism:
        rows = rows.repartition("page")
    sketches = stage_to_parquet(
        _map_partitions(rows, _build_sketches, "html", _SKETCH_SCHEMA)
    )
    hot_keys = HotKeys(sketches, ["shape"])
    shapes = sketches.groupBy("host", "shape").agg(min_by("tree", "page").alias("tree"))
    slots = _assign_host_slots(stage_to_parquet(shapes), max(cohort_pages, 2))
    deduplicated = sketches.drop("tree").dropDuplicates(["host", "page"])
    flagged_pages = hot_keys.salted(
        lookup(deduplicated, _find_original_pages(sketches), ["host", "page"], "left"),
        col("page"),
    )
    classified_texts = _classify_template_texts(
        lookup(
            flagged_pages, hot_keys.replicated(slots.drop("host")), ["shape", "_salt"]
        )
    )
    outlines = lookup(
        _map_partitions(rows, _build_outlines, "html", _OUTLINE_SCHEMA),
        _find_outlier_texts(sketches, classified_texts),
        ["host", "page"],
        "left",
    )
    # A sort-merge join puts parsing and extraction in separate stages, so each task needs one Python worker, not two.
    verdicts = hot_keys.replicated(
        _collect_slot_verdicts(slots, classified_texts)
    ).hint("merge")
    joined = lookup(
        hot_keys.salted(outlines, col("page")), verdicts, ["shape", "_salt"]
    )
    texts = _map_partitions(joined, _extract_article_texts, "outline", _TEXT_SCHEMA)
    return texts.withColumn("n_chars", length("text").cast("long"))


def _assign_host_slots(shapes: DataFrame, size: int) -> DataFrame:
    """Map the `tree` nodes of each `host` and `shape` to `slots` in the host's wrapper.

    Cohorts may order their slots differently, so the merged tree can contain the same layout more than once.
    Matching each tree against the final wrapper makes its slot assignment independent of its cohort.
    """
    wrappers = _merge_host_trees(shapes, size, min_trees=2).selectExpr(
        "host", "tree AS wrapper"
    )
    joined = salted_lookup(
        shapes, wrappers, ["host"], col("shape")
    ).sortWithinPartitions("host")
    return stage_to_parquet(
        _map_partitions(joined, _map_nodes_to_slots, "wrapper", _SLOT_SCHEMA)
    )


def _merge_host_trees(trees: DataFrame, size: int, min_trees: int) -> DataFrame:
    """Merge trees in cohorts, recursing on the results until one `tree` remains per `host`."""
    salted = HotKeys(trees, ["host"]).salted(trees, col("shape"))
    sorted_trees = salted.repartition("host", "_salt").sortWithinPartitions(
        "host", "_salt", "shape"
    )
    merged = stage_to_parquet(
        _map_partitions(
            sorted_trees,
            partial(_merge_cohort_trees, size=size, min_trees=min_trees),
            "tree",
            _TREE_SCHEMA,
        )
    )
    is_finished = merged.groupBy("host").count().where("count > 1").isEmpty()
    return merged if is_finished else _merge_host_trees(merged, size, min_trees=1)


def _find_original_pages(sketches: DataFrame) -> DataFrame:
    """Return each `host` and `page` with enough text not seen on the host's earlier pages, flagged as `original`."""
    page_chars_expr = (
        "aggregate(entries, 0L, (total, entry) -> total + entry.own) AS page_chars"
    )
    texts = (
        sketches.selectExpr("host", "page", page_chars_expr, "entries")
        .selectExpr("*", "inline(entries)")
        .where("own > 0")
    )
    first_occurrences = texts.groupBy("host", "text").agg(
        F.min("page").alias("page"),
        min_by("page_chars", "page").alias("page_chars"),
        F.max("own").alias("own"),
    )
    pages = first_occurrences.groupBy("host", "page", "page_chars").agg(
        (col("page_chars") - F.sum("own")).alias("shared")
    )
    originals = pages.where(col("shared") < DUPLICATE_SHARE * col("page_chars"))
    return originals.select("host", "page", lit(True).alias("original"))


def _classify_template_texts(pages_with_slots: DataFrame) -> DataFrame:
    """Compute counts and a `template` flag per `host`, `slot` and `text`, using the same rule as `Slot.template`.

    Rows with a null `text` hold slot-level totals.
    """
    entries = pages_with_slots.selectExpr(
        "host", "slots", "original", "inline(entries)"
    )
    counts = stage_to_parquet(
        entries.groupBy("host", expr("slots[node] AS slot"), "witnesses", "text").agg(
            count("*").alias("nodes"),
            expr("count_if(original AND chars > 0) AS pages"),
            F.sum("chars").alias("chars"),
            F.sum("linked").alias("linked"),
        )
    )
    slot_stats = counts.groupBy("host", "slot").agg(
        F.max("nodes").alias("slot_nodes"),
        F.max("pages").alias("slot_pages"),
        expr("count_if(text IS NOT NULL AND pages > 0) > 1 AS seen_to_vary"),
        expr(
            "max(pages) > 0 AND every(pages = 0 OR pages >= witnesses) AS takes_turns"
        ),
    )
    is_constant = expr("pages >= witnesses") & (
        col("pages") >= CONSTANT_SHARE * col("slot_pages")
    )
    text_stats = salted_lookup(
        counts, stage_to_parquet(slot_stats), ["host", "slot"], col("text")
    )
    return text_stats.withColumn(
        "template", expr("takes_turns AND pages > 0") | is_constant
    )


def _collect_slot_verdicts(slots: DataFrame, classified_texts: DataFrame) -> DataFrame:
    """Collect each node's slot classification into `verdicts` per `shape`, omitting rotating texts to limit size."""
    slot_stats = classified_texts.groupBy(
        "host", "slot", "slot_nodes", "seen_to_vary", "takes_turns"
    ).agg(
        expr("collect_list(if(template AND NOT takes_turns, text, NULL)) AS constants"),
        expr("sum(if(template OR text IS NULL, 0, chars)) AS chars"),
        expr("sum(if(template OR text IS NULL, 0, linked)) AS linked"),
    )
    nodes = slots.select("host", "shape", posexplode("slots").alias("node", "slot"))
    verdicts = collect_list(struct("node", *slot_stats.drop("host").columns)).alias(
        "verdicts"
    )
    return stage_to_parquet(
        salted_lookup(nodes, slot_stats, ["host", "slot"], col("shape"))
        .groupBy("shape")
        .agg(verdicts)
    )


def _find_outlier_texts(sketches: DataFrame, classified_texts: DataFrame) -> DataFrame:
    """Collect outliers (`strays`) per `host` and `page`: texts in a rotating slot found only on near-duplicates."""
    outliers = classified_texts.where("takes_turns AND NOT template").select(
        "host", "text", "slot"
    )
    texts = sketches.selectExpr("host", "page", "explode(entries.text) AS text").where(
        "text IS NOT NULL"
    )
    matches = salted_lookup(
        texts, stage_to_parquet(outliers), ["host", "text"], col("page"), "inner"
    )
    return stage_to_parquet(
        matches.groupBy("host", "page").agg(
            collect_set(struct("slot", "text")).alias("strays")
        )
    )


@dataclass(eq=False)
class Slot:
    """A position in a wrapper. `pages` counts the pages with text here, and `texts` holds the page count per text."""

    label: tuple[str, str, bool]
    children: list[Slot] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)
    texts: Counter[str] = field(default_factory=Counter)
    pages: int = 0

    def template(self) -> set[str]:
        """Return the constant texts, or all texts if the slot only rotates through recurring values."""
        recurring = {
            text: n_pages
            for text, n_pages in self.texts.items()
            if n_pages >= _min_support(self.label)
        }
        if recurring and sum(recurring.values()) == self.texts.total():
            return set(recurring)
        return {
            text
            for text, n_pages in recurring.items()
            if n_pages >= CONSTANT_SHARE * self.pages
        }


def match_trees(slot: Slot, node: Node) -> tuple[int, dict[Node, Slot]]:
    """Return the score and node-to-slot mapping of the best match that preserves ancestry and sibling order.

    Each matched node scores one point, plus one if its text was already seen in that slot.
    """
    if slot.label != node.label:
        return 0, {}
    common_labels = {child.label for child in slot.children} & {
        child.label for child in node.children
    }
    nodes = [child for child in node.children if child.label in common_labels]
    # Dynamic programming state for each prefix of `nodes`: the best score and a linked list of its matches.
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(nodes) + 1)
    for child_slot in (
        child for child in slot.children if child.label in common_labels
    ):
        row = best[:1]
        for child, diagonal, above in zip(nodes, best, best[1:]):
            score, child_matches = match_trees(child_slot, child)
            row.append(
                max(
                    above,
                    row[-1],
                    (diagonal[0] + score, (child_matches, diagonal[1])),
                    key=itemgetter(0),
                )
            )
        best = row
    (score, backpointer), node_to_slot = best[-1], {node: slot}
    while backpointer:
        child_matches, backpointer = backpointer
        node_to_slot |= child_matches
    return (
        score + 1 + any(block.text in slot.texts for block in node.blocks[:1]),
        node_to_slot,
    )


class TreeAlignment:
    """Aligns and merges trees into a single tree of `slots` under `root`."""

    def __init__(self, label: tuple[str, str, bool]) -> None:
        self.root = Slot(label)
        self.slots = [self.root]

    def add(self, page: Node, is_original: bool = True) -> None:
        self._merge(self.root, page, match_trees(self.root, page)[1], is_original)

    def _merge(
        self, slot: Slot, node: Node, node_to_slot: dict[Node, Slot], is_original: bool
    ) -> None:
        """Merge a node into its slot. Each unmatched child gets a new slot after its previous sibling's."""
        slot.nodes.append(node)
        if is_original and node.blocks:
            slot.pages += 1
            slot.texts.update({block.text for block in node.blocks})
        positions = {child: index for index, child in enumerate(slot.children, 1)}
        insertions, position = [], 0
        for child in node.children:
            if child in node_to_slot:
                position = positions[node_to_slot[child]]
            else:
                self.slots.append(node_to_slot.setdefault(child, Slot(child.label)))
                insertions.append((position, node_to_slot[child]))
            self._merge(node_to_slot[child], child, node_to_slot, is_original)
        for position, new_slot in reversed(insertions):
            slot.children.insert(position, new_slot)


class ArticleExtractor:
    """Extracts a page's article once the variable blocks of each node have been identified."""

    def __init__(self) -> None:
        self._varying: dict[Node, list[Block]] = {}
        self._prose: dict[Node, float] = {}
        self._seen_to_vary: set[Node] = set()

    def settle(
        self,
        node: Node,
        variable_blocks: list[Block],
        n_chars: int,
        n_link_chars: int,
        n_nodes: int,
        has_multiple_texts: bool,
    ) -> None:
        """Record a node's variable blocks and the mean prose length across the `n_nodes` nodes in its slot."""
        is_menu = n_link_chars > MENU_SHARE * n_chars and node.tag != "h1"
        self._varying[node] = [] if is_menu else variable_blocks
        self._prose[node] = 0 if is_menu else n_chars / n_nodes
        if has_multiple_texts:
            self._seen_to_vary.add(node)

    def main_text(self, page: Node) -> str:
        """Find the article subtree and join its variable blocks, prepending the preceding headline if needed."""
        article = page
        while (branch := self._branch(article)) is not None:
            article = branch
        nodes = list(article.walk(into_chrome=False))
        blocks = sorted(block for node in nodes for block in self._varying[node])
        if blocks and not any(
            node.tag == "h1" and self._varying[node] for node in nodes
        ):
            # Treat a heading in the page header as the site name unless it differs across pages.
            candidates = (
                *article.walk(),
                *page.walk(into_chrome=False),
                *self._seen_to_vary.intersection(page.walk()),
            )
            headlines = (
                block
                for node in candidates
                if node.tag == "h1"
                for block in self._varying[node]
            )
            blocks[:0] = sorted(block for block in headlines if block < blocks[0])[-1:]
        return "\n".join(block.text for block in blocks)

    def _branch(self, node: Node) -> Node | None:
        """Return the child containing the entire article, or None if `node` is the article root."""
        prose = {
            child: self._prose_by_tag(child)
            for child in node.children
            if not child.chrome
        }
        if node.tag == "article" or not prose:
            return None
        best = max(
            prose,
            key=lambda child: prose[child].total()
            * (HEADLINE_WEIGHT if _is_complete_article(prose[child]) else 1),
        )
        if best.repeated or best.tag in PROSE_TAGS:
            return None
        if _is_complete_article(prose[best]):
            return best
        if prose[best].total() < ARTICLE_SHARE * (
            self._prose[node] + sum(map(Counter.total, prose.values()))
        ):
            return None
        siblings = [
            child for child in prose if child is not best and prose[child].total()
        ]
        is_article_section = (best.name or best.tag == "section") and any(
            child.label == best.label for child in siblings
        )
        return (
            None
            if is_article_section
            or any(child.tag in PROSE_TAGS - {"h1"} for child in siblings)
            else best
        )

    def _prose_by_tag(self, node: Node) -> Counter[str]:
        prose: Counter[str] = Counter()
        for descendant in node.walk(into_chrome=False):
            prose[descendant.tag] += self._prose[descendant]
        return prose


class Wrapper(ArticleExtractor):
    """Induces a wrapper from in-memory pages to separate their shared template from page-specific content."""

    def __init__(self, pages: list[Node]) -> None:
        super().__init__()
        alignment = TreeAlignment(pages[0].label)
        seen = set()
        for page in pages:
            texts = _get_distinguishing_texts(page)
            alignment.add(
                page,
                sum(map(len, texts & seen)) < DUPLICATE_SHARE * sum(map(len, texts)),
            )
            seen |= texts
        self.root = alignment.root
        for slot in alignment.slots:
            template = slot.template()
            variable_blocks = {
                node: [block for block in node.blocks if block.text not in template]
                for node in slot.nodes
            }
            n_chars = sum(
                len(block.text)
                for blocks in variable_blocks.values()
                for block in blocks
            )
            n_link_chars = sum(
                block.linked for blocks in variable_blocks.values() for block in blocks
            )
            for node, blocks in variable_blocks.items():
                self.settle(
                    node,
                    blocks,
                    n_chars,
                    n_link_chars,
                    len(variable_blocks),
                    len(slot.texts) > 1,
                )


def _is_complete_article(prose: Counter[str]) -> bool:
    """Check whether a subtree has an `article` or `main` tag, or a headline with at least as much other prose."""
    return "article" in prose or "main" in prose or 0 < 2 * prose["h1"] <= prose.total()


def _min_support(label: tuple[str, str, bool]) -> int:
    """Return the minimum page count for template text.

    Plain prose requires three pages, since two articles can easily share a heading or paragraph.
    """
    tag, name, _ = label
    return 3 if tag in PROSE_TAGS and not name else 2


def _get_distinguishing_texts(page: Node) -> set[str]:
    """Return the texts used for near-duplicate detection, excluding page chrome and blocks with links."""
    return {
        block.text
        for node in page.walk(into_chrome=False)
        for block in node.blocks
        if not block.linked
    }


def _hash_text(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode()), signed=True)


def _compute_shape_key(host: str, page: Node) -> str:
    """Hash the host and outline structure, so that a host's pages share a key if they differ only in text."""
    return xxhash.xxh3_128_hexdigest(
        repr(
            (host, [(node.label, len(node.children)) for node in page.walk()])
        ).encode()
    )


def _map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    payload_column: str,
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's rows, converting them to dicts in slices sized by `payload_column`."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row_slice in iter_slices(batch[payload_column])
            for row in batch[row_slice].to_pylist()
        )
        for results in batched(func(input_rows), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return rows.mapInArrow(process_batches, output_ddl)


def _build_sketches(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield a sketch of each page with hashed texts: a `tree` for alignment and `entries` for each node and text."""
    for row in rows:
        page = outline(row.pop("html"))
        distinguishing_lengths, entries = {
            text: len(text) for text in _get_distinguishing_texts(page)
        }, []
        for index, node in enumerate(page.walk()):
            chars, link_chars, min_support = (
                Counter(),
                Counter(),
                _min_support(node.label),
            )
            for block in node.blocks:
                chars[block.text] += len(block.text)
                link_chars[block.text] += block.linked
            entries.append(
                (index, min_support, None, chars.total(), link_chars.total(), 0)
            )
            entries += [
                (
                    index,
                    min_support,
                    _hash_text(text),
                    chars[text],
                    link_chars[text],
                    distinguishing_lengths.pop(text, 0),
                )
                for text in chars
            ]
            node.blocks = [
                block._replace(text=str(_hash_text(block.text)))
                for block in node.blocks[:1]
            ]
        yield row | {
            "shape": _compute_shape_key(row["host"], page),
            "tree": serialise_outline(page),
            "entries": entries,
        }


def _merge_cohort_trees(
    rows: Iterator[dict], size: int, min_trees: int
) -> Iterator[dict]:
    for _, host_rows in groupby(rows, itemgetter("host", "_salt")):
        for cohort in _split_into_cohorts(host_rows, size):
            yield cohort[0] | {
                "tree": serialise_outline(
                    _slot_tree_to_outline(
                        _align_trees([row["tree"] for row in cohort]).root, min_trees
                    )
                )
            }


def _align_trees(trees: list[bytes]) -> TreeAlignment:
    pages = list(map(unpacked, trees))
    alignment = TreeAlignment(pages[0].label)
    for page in pages:
        alignment.add(page)
    return alignment


def _slot_tree_to_outline(slot: Slot, min_trees: int) -> Node:
    """Convert a slot tree to an outline.

    Each slot keeps its most common text to guide matching, provided it occurs in at least `min_trees` trees.
    """
    blocks = [
        Block(0, text, 0)
        for text, n_trees in slot.texts.most_common(1)
        if n_trees >= min_trees
    ]
    return Node(
        *slot.label,
        False,
        blocks,
        [_slot_tree_to_outline(child, min_trees) for child in slot.children],
    )


def _map_nodes_to_slots(rows: Iterator[dict]) -> Iterator[dict]:
    for wrapper, wrapper_rows in groupby(rows, itemgetter("wrapper")):
        alignment = _align_trees([wrapper])
        slot_ids = {slot: index for index, slot in enumerate(alignment.slots)}
        for row in wrapper_rows:
            nodes = list(unpacked(row["tree"]).walk())
            node_to_slot = match_trees(alignment.root, nodes[0])[1]
            if len(node_to_slot) < len(nodes):
                # The text match bonus left a node unmatched. Retry on structure alone, which matches every node.
                for node in nodes:
                    node.blocks = []
                node_to_slot = match_trees(alignment.root, nodes[0])[1]
            yield {
                "host": row["host"],
                "shape": row["shape"],
                "slots": [slot_ids[node_to_slot[node]] for node in nodes],
            }


def _build_outlines(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        page = outline(row.pop("html"))
        yield row | {
            "shape": _compute_shape_key(row["host"], page),
            "outline": serialise_outline(page),
        }


def _extract_article_texts(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        nodes = list(unpacked(row["outline"]).walk())
        extractor = ArticleExtractor()
        outliers = {
            (outlier["slot"], outlier["text"]) for outlier in row["strays"] or ()
        }
        for verdict in row["verdicts"]:
            node, constants = nodes[verdict["node"]], set(verdict["constants"])
            if verdict["takes_turns"]:
                variable_blocks = [
                    block
                    for block in node.blocks
                    if (verdict["slot"], _hash_text(block.text)) in outliers
                ]
            else:
                variable_blocks = [
                    block
                    for block in node.blocks
                    if not constants or _hash_text(block.text) not in constants
                ]
            extractor.settle(
                node,
                variable_blocks,
                *itemgetter("chars", "linked", "slot_nodes", "seen_to_vary")(verdict),
            )
        yield {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": extractor.main_text(nodes[0]),
        }


def _split_into_cohorts(rows: Iterable[dict], size: int) -> Iterator[list[dict]]:
    """Yield consecutive batches of `size` rows, including any remainder in the last batch."""
    buffer = []
    for row in rows:
        buffer.append(row)
        if len(buffer) == 2 * size:
            yield buffer[:size]
            del buffer[:size]
    yield buffer
