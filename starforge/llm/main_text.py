"""Main-text extraction from web pages using boosted trees on DOM nodes and hierarchical decoding.

The model predicts whether each node's subtree contains main text. Applied independently, these
predictions could keep a paragraph inside a dropped sidebar. Decoding therefore picks the most
likely selection in which every selected node's parent is also selected.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starforge.llm.arrays import counts_to_offsets, text_chunks
from starforge.llm.boosting import Forest, fit_forest
from starforge.llm.documents import valid_utf8_text
from starforge.llm.dom import Tree, parse_pages
from starforge.llm.dom_features import node_features
from starforge.llm.layouts import generate_example_pages

BLOCK_SEPARATOR = "\n\n"
EXAMPLE_PAGES = 2000
MAX_TRAINING_NODES = 100_000
CHUNK_BYTES = 2**20
_PAGE_BATCH_SIZE = 200


def fit_main_text_model(
    examples: Sequence[tuple[str, str]], max_nodes: int = MAX_TRAINING_NODES
) -> Forest:
    """Fit a model on at most `max_nodes` nodes sampled from (HTML, main text) pairs."""
    batch_starts = range(0, len(examples), _PAGE_BATCH_SIZE)
    batches = (
        _labelled_nodes(examples[i : i + _PAGE_BATCH_SIZE]) for i in batch_starts
    )
    features, labels, page_sizes = map(np.concatenate, zip(*batches))
    # Sample nodes from small pages at a higher rate so that large pages don't dominate.
    sample_idx = np.argsort(np.random.default_rng(0).random(len(labels)) * page_sizes)[
        :max_nodes
    ]
    return fit_forest(
        features[sample_idx],
        labels[sample_idx],
        n_trees=90,
        depth=6,
        rate=0.3,
        feature_share=0.5,
    )


@cache
def default_model() -> Forest:
    """Return a model fitted on first use to synthetic common layouts, needing no labelled pages."""
    return fit_main_text_model(generate_example_pages(EXAMPLE_PAGES))


def extract_main_text(pages: DataFrame, model: Forest | None = None) -> DataFrame:
    """Add `text`: each page's article blocks in document order, separated by blank lines.

    `html` is parsed in full, even if long, deeply nested or malformed. Null pages and pages without
    main text yield an empty string. Rows are processed independently, so ids and duplicates have no
    effect. An existing `text` column is replaced, and empty input produces no rows.
    """
    model = model or default_model()

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in text_chunks(batches, CHUNK_BYTES):
            yield pa.array(
                extract_main_text_batch(htmls.to_pylist(), model), pa.string()
            )

    return pages.withColumn("text", extract(valid_utf8_text("html")))


def extract_main_text_batch(htmls: list[str], model: Forest) -> list[str]:
    """Return the main text of each page in a batch."""
    tree = parse_pages(htmls)
    log_odds = np.where(
        _is_redundant_wrapper(tree), 0, model.log_odds(node_features(tree))
    )
    keep_mask = select_content_nodes(tree.parent.tolist(), log_odds.tolist())
    blocks = [text if keep else "" for text, keep in zip(tree.texts, keep_mask)]
    pages = (blocks[root : tree.end[root]] for root in tree.roots)
    return [BLOCK_SEPARATOR.join(filter(None, page)) for page in pages]


def select_content_nodes(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds, selecting no node without its parent.

    Parents precede their children, and a root is its own parent. A bottom-up pass computes each
    subtree's maximum gain, then a top-down pass selects the nodes with positive gain.
    """
    gain = list(log_odds)
    for node in reversed(range(len(parents))):
        if gain[node] > 0 and parents[node] != node:
            gain[parents[node]] += gain[node]
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(gain[node] > 0 and (parent == node or keep_mask[parent]))
    return keep_mask


def _is_redundant_wrapper(tree: Tree) -> np.ndarray:
    """Flag single-child wrappers that are the only child of a wrapper with the same markup.

    They add no evidence. If each one counted, deep nesting alone would outweigh the text inside.
    """
    node = np.arange(len(tree.texts))
    parent = tree.parent
    is_wrapper = (tree.end > node + 1) & (tree.end == np.roll(tree.end, -1))
    markup = np.stack([tree.role, tree.main_words, tree.noise_words])
    return (
        (parent != node)
        & is_wrapper
        & is_wrapper[parent]
        & (markup == markup[:, parent]).all(axis=0)
    )


def _labelled_nodes(examples: Sequence[tuple[str, str]]) -> tuple[np.ndarray, ...]:
    """Return each node's features, label (1 if its subtree has main text) and page node count."""
    tree = parse_pages([html for html, _ in examples])
    main_blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for _, text in examples]
    page = np.cumsum(tree.depth == 0) - 1
    main_prefix_sums = counts_to_offsets(
        [text in main_blocks[i] for text, i in zip(tree.texts, page)]
    )
    labels = (main_prefix_sums[tree.end] > main_prefix_sums[:-1]).astype(float)
    return node_features(tree), labels, np.bincount(page)[page]
