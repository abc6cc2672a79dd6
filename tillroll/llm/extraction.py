"""Main text extraction from web pages, using a bidirectional LSTM to classify blocks.

Each page is a sequence of leaf blocks. A block is represented by a tag path embedding, a hashed bag-of-words embedding
and a few structural features. The network processes the full sequence in both directions before labelling blocks. See
Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.batches import Words, with_kernel_columns
from tillroll.llm.columns import sanitize_text
from tillroll.llm.html_blocks import Element, Page
from tillroll.llm.lstm import Bags, Sequences, Weights, init_weights, predict, train
from tillroll.llm.page_layouts import SyntheticPageGenerator, label_blocks_by_landmarks
from tillroll.llm.sampling import sample_by_key

SAMPLE_PAGES = 200
# Larger pages are excluded from training but are still extracted.
SAMPLE_PAGE_BYTES = 200_000
COMPOSED_PAGES = 4_000
EPOCHS = 5

WORD_BUCKETS = 4_096
# A name gets an embedding only if it appears in at least this many training pages.
MIN_PAGES_PER_NAME = 4
NUM_BLOCK_FEATURES = 15


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier, with a vocabulary that maps each name to its row in the path embedding table."""

    names: dict[str, int]
    weights: Weights

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Page, Sequence[bool]]],
        epochs: int = EPOCHS,
        seed: int = 0,
    ):
        """Train on pages whose blocks are labelled as main text or boilerplate."""
        pages, labels = zip(*examples)
        doc_freq = Counter(
            chain.from_iterable(
                {*chain.from_iterable(map(_all_names, page.elements))} for page in pages
            )
        )
        frequent_names = sorted(
            name for name, count in doc_freq.items() if count >= MIN_PAGES_PER_NAME
        )
        name_ids = {name: i for i, name in enumerate(frequent_names)}
        rng = np.random.default_rng(seed)
        weights = init_weights(len(name_ids), WORD_BUCKETS, NUM_BLOCK_FEATURES, rng)
        train(
            weights,
            _build_sequences(pages, name_ids),
            np.fromiter(chain.from_iterable(labels), np.float32),
            epochs,
            rng,
        )
        return cls(name_ids, weights)

    def extract(self, html: pa.Array) -> list:
        """Return each page's main text, its length, the total block count and the main text block count."""
        pages = [Page(source) for source in html.to_pylist()]
        sequences = _build_sequences(pages, self.names)
        masks = np.split(
            predict(self.weights, sequences) >= 0.5, sequences.offsets[1:-1]
        )
        main_blocks = [
            [block.text for block in compress(page.blocks, mask)]
            for page, mask in zip(pages, masks)
        ]
        texts = ["\n".join(blocks) for blocks in main_blocks]
        return [
            texts,
            list(map(len, texts)),
            np.diff(sequences.offsets),
            list(map(len, main_blocks)),
        ]


def _build_sequences(pages: Sequence[Page], name_ids: Mapping[str, int]) -> Sequences:
    paths = [path for page in pages for path in _encode_block_paths(page, name_ids)]
    words = Words.between_blanks(
        pa.array([block.text for page in pages for block in page.blocks], pa.string())
    )
    return Sequences(
        Bags(
            np.fromiter(chain.from_iterable(paths), np.intp),
            lengths_to_offsets(list(map(len, paths))),
        ),
        Bags((words.hashes() % WORD_BUCKETS).astype(np.intp), words.offsets),
        np.fromiter(
            chain.from_iterable(map(_extract_block_features, pages)),
            (np.float32, NUM_BLOCK_FEATURES),
        ),
        lengths_to_offsets([len(page.blocks) for page in pages]),
    )


def _leaf_names(element: Element) -> tuple[str, ...]:
    """Return the names that mark the end of a path: the prefixed tags of the element and its parent."""
    return f"={element.names[0]}", f"^{(element.parent or element).names[0]}"


def _all_names(element: Element) -> tuple[str, ...]:
    return element.names + _leaf_names(element)


def _encode_block_paths(page: Page, name_ids: Mapping[str, int]) -> Iterator[list[int]]:
    """Yield the deduplicated IDs of the in-vocabulary names on each block's path from the root."""
    paths = {None: ()}
    for element in page.elements:
        parent_path = paths[element.parent]
        new_ids = [
            name_ids[name]
            for name in element.names
            if name in name_ids and name_ids[name] not in parent_path
        ]
        paths[element] = (
            (*parent_path, *dict.fromkeys(new_ids)) if new_ids else parent_path
        )
    for block in page.blocks:
        yield [
            *paths[block.element],
            *(
                name_ids[name]
                for name in _leaf_names(block.element)
                if name in name_ids
            ),
        ]


def _extract_block_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield features for each block: text statistics, DOM distance to adjacent blocks and surrounding text density."""
    root = page.elements[0]
    prose_by_parent = Counter()
    for block in page.blocks:
        prose_by_parent[block.element.parent or root] += len(block.text) * (
            1 - block.clickable_share
        )
    densest_subtree = _subtree(
        page, max(prose_by_parent, key=prose_by_parent.get, default=None)
    )
    headline_subtree = _subtree(page, _find_headline_container(page))

    total_prose = root.prose + 1
    max_prose = max(prose_by_parent.values(), default=0) + 1
    for block, next_shared_depth in zip(
        page.blocks, [*(block.shared_depth for block in page.blocks[1:]), 0]
    ):
        element, text = block.element, block.text
        parent = element.parent or root
        yield (
            min(math.log(len(text) + 1), 6.5) / 2 - 2,
            2 * block.clickable_share,
            text.endswith((".", "!", "?", "。")),
            len(text) > 8 and page.title.startswith(text),
            len(element.names) > 1,
            len(parent.names) > 1,
            min(element.depth - block.shared_depth, 4) - 1,
            min(element.depth - next_shared_depth, 4) - 1,
            element.prose / total_prose,
            2 * parent.prose / total_prose,
            (parent.parent or root).prose / total_prose,
            2 * prose_by_parent[parent] / max_prose,
            element in densest_subtree,
            element in headline_subtree,
            parent is root,
        )


def _subtree(page: Page, root: Element | None) -> set[Element]:
    subtree = set()
    for element in page.elements:
        if element is root or element.parent in subtree:
            subtree.add(element)
    return subtree


def _find_headline_container(page: Page) -> Element | None:
    """Return the nearest ancestor of the page's last ``h1`` that contains additional prose."""
    container = heading = next(
        (element for element in reversed(page.elements) if element.names[0] == "h1"),
        None,
    )
    while container and container.prose == heading.prose:
        container = container.parent
    return container


def train_block_labeller(
    pages_df: DataFrame,
    html: Column | str = "html",
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = COMPOSED_PAGES,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller without manual labels, using up to ``sample_pages`` input pages plus synthetic pages.

    Sampled pages whose markup identifies the article are used directly and also supply words for the synthetic pages.
    Sampling uses a content hash, so the same pages always produce the same labeller. Empty input is supported.
    """
    eligible_df = pages_df.select(sanitize_text(html).alias("html")).filter(
        F.octet_length("html").between(1, SAMPLE_PAGE_BYTES)
    )
    parsed_pages = map(
        Page,
        sorted(
            row.html
            for row in sample_by_key(eligible_df, "html", sample_pages, seed=seed)
            .distinct()
            .collect()
        ),
    )
    labelled_pages = [
        (page, labels)
        for page in parsed_pages
        if (labels := label_blocks_by_landmarks(page))
    ]
    article_words = (
        block.text.split()
        for page, labels in labelled_pages
        for block in compress(page.blocks, labels)
    )
    generator = SyntheticPageGenerator(list(chain.from_iterable(article_words)), seed)
    return BlockLabeller.fit(
        [*labelled_pages, *(generator.page() for _ in range(composed_pages))], seed=seed
    )


def extract_main_text(
    pages_df: DataFrame, labeller: BlockLabeller, html: Column | str = "html"
) -> DataFrame:
    """Add each full page's main ``text`` (one line per block), plus ``n_chars``, ``n_blocks`` and ``n_main_blocks``.

    Pages that are null, empty or have no main text give ''. Existing columns with these four names are replaced.
    Rows map one to one, so duplicates are kept and empty input gives empty output.
    """
    schema = "text string, n_chars bigint, n_blocks bigint, n_main_blocks bigint"
    return with_kernel_columns(pages_df, labeller.extract, schema, sanitize_text(html))
