"""Extract the main text of web pages with a recurrent network that classifies each block in its page context.

Training is weakly supervised: labels come from the markup that identifies main content and boilerplate, so no manual
annotation is needed. Pages with such markup are used as is, with restyled blocks inserted, and with that markup
masked, so the network also learns to use links, lengths, words and neighboring blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import lengths_to_offsets, slice_by_text_bytes
from tickloom.llm.block_network import BlockNetwork
from tickloom.llm.hashing import plain_words
from tickloom.llm.html_blocks import PATH_BITS, TAG_BITS, Block, text_blocks

Page = Sequence[Block]

_WORD_BUCKETS = 32
_LABELLING_BATCH_BYTES = 2 << 20


def fit_extractor(
    pages: DataFrame, max_pages: int = 400, max_page_bytes: int = 1 << 18, seed: int = 0
) -> BlockNetwork:
    """Train on a hash-based sample of up to ``max_pages`` distinct ``html`` values of at most ``max_page_bytes``.

    The defaults cap the sample at 100 MB. If the sample contains no text, the network keeps every block.
    """
    eligible = pages.select(F.xxhash64("html", F.lit(seed)).alias("draw"), "html")
    eligible = eligible.filter(F.octet_length("html").between(1, max_page_bytes))
    sampled_hashes = eligible.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = (
        eligible.join(F.broadcast(sampled_hashes), "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )

    rng = Random(seed)
    parsed_pages = filter(None, map(text_blocks, sample["html"].to_pylist()))
    examples = [
        example
        for page in parsed_pages
        for example in _generate_training_examples(page, rng)
    ]
    labels = np.array(
        [label for _, page_labels in examples for label in page_labels], np.float32
    )
    return BlockNetwork.fit(
        *featurize_blocks([page for page, _ in examples]), labels, seed=seed
    )


def extract_text(pages: DataFrame, network: BlockNetwork) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` classified as main content, one per line.

    No shuffle is required. Null, empty and boilerplate-only pages get an empty string. Only ``html`` is read, so ids,
    duplicates and other columns have no effect. An existing ``text`` is overwritten. Empty input gives empty output.
    """

    @F.arrow_udf("string")
    def extract_main_text(htmls: pa.Array) -> pa.Array:
        texts = []
        for batch_slice in slice_by_text_bytes(htmls, _LABELLING_BATCH_BYTES):
            parsed_pages = [
                text_blocks(html) for html in htmls[batch_slice].to_pylist()
            ]
            features, offsets = featurize_blocks(parsed_pages)
            is_main = np.split(
                network.probabilities(features, offsets) >= 0.5, offsets[1:-1]
            )
            texts += [
                "\n".join(block.text for block in compress(*page))
                for page in zip(parsed_pages, is_main)
            ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_main_text(F.coalesce("html", F.lit(""))))


def featurize_blocks(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block (tag path, hashed words, numeric features) and each page's row offsets."""
    blocks = [block for page in pages for block in page]
    words, word_offsets = plain_words(
        pa.array([block.text for block in blocks], pa.string())
    )
    n_words = np.diff(word_offsets)
    buckets = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, n_words) + (
        words % _WORD_BUCKETS
    ).astype(int)
    word_counts = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    columns = [
        _masks_to_vectors([block.path for block in blocks], PATH_BITS),
        _masks_to_vectors([block.tag for block in blocks], TAG_BITS),
        word_counts / (n_words[:, None] + 4),
        np.tanh(np.log1p(n_words) / 3),
        np.array(
            [row for page in pages for row in _compute_numeric_features(page)]
        ).reshape(-1, 6)
        * 2
        - 1,
    ]
    return np.column_stack(columns).astype(np.float32), lengths_to_offsets(
        [len(page) for page in pages]
    )


def _masks_to_vectors(masks: list[int], bits: int) -> np.ndarray:
    return ((np.array(masks, np.int64)[:, None] >> np.arange(bits)) & 1) / 4


def _compute_numeric_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield features in [0, 1] for each block. The last is a constant that acts as the first layer's bias."""
    has_main_markup = _has_main_content_markup(page)
    for block, weight in zip(page, _compute_container_weights(page)):
        yield block.in_main, block.in_furniture, has_main_markup, block.link_share, weight, 1.0


def _has_main_content_markup(page: Page) -> bool:
    return any(block.in_main and not block.in_furniture for block in page)


def _compute_container_weights(page: Page) -> list[float]:
    """For each block, return its container's non-link, non-boilerplate text length relative to the page maximum."""
    text_lengths: Counter[int] = Counter()
    for block in page:
        text_lengths[block.container] += (
            0 if block.in_furniture else len(block.text) * (1 - block.link_share)
        )
    max_length = max(text_lengths.values(), default=0) or 1
    return [text_lengths[block.container] / max_length for block in page]


def _infer_labels_from_markup(page: Page) -> list[bool]:
    """Label main content blocks from the markup, falling back to the containers with the most text."""
    if _has_main_content_markup(page):
        return [block.in_main and not block.in_furniture for block in page]
    return [
        weight >= 0.5 and not block.in_furniture
        for block, weight in zip(page, _compute_container_weights(page))
    ]


def _generate_training_examples(
    page: Page, rng: Random
) -> Iterator[tuple[Page, list[bool]]]:
    """Yield the original page and its augmented variants, each with its labels."""
    labels = _infer_labels_from_markup(page)
    yield page, labels

    augmented = list(page)
    for _ in range(rng.randint(2, 6)):
        pos = rng.randint(0, len(augmented))
        augmented[pos:pos] = _augment_block_markup(page, rng)
    yield augmented, _infer_labels_from_markup(augmented)

    if _has_main_content_markup(page):
        mark_boilerplate = rng.random() < 0.5
        path_mask = (1 << (PATH_BITS if mark_boilerplate else TAG_BITS)) - 1
        noisy_paths = {
            block.path: block.path & path_mask | _random_path(rng) for block in page
        }
        masked_page = [
            block._replace(
                path=noisy_paths[block.path],
                in_main=False,
                in_furniture=block.in_furniture and mark_boilerplate,
            )
            for block in page
        ]
        pos, inserted = rng.randint(0, len(page)), (
            _augment_block_markup(page, rng) if mark_boilerplate else []
        )
        inserted = [block._replace(in_furniture=True) for block in inserted]
        yield masked_page[:pos] + inserted + masked_page[pos:], labels[:pos] + [
            False
        ] * len(inserted) + labels[pos:]


def _augment_block_markup(page: Page, rng: Random) -> list[Block]:
    """Sample a few blocks and randomize their markup, e.g. to simulate prose in comments or links in an article."""
    markup = {
        "path": rng.choice(page).path | _random_path(rng),
        "tag": rng.choice([rng.choice(page).tag, 1 << rng.randrange(TAG_BITS)]),
        "container": rng.choice([rng.choice(page).container, -rng.randint(1, 1000)]),
        "in_main": rng.random() < 0.65,
        "in_furniture": rng.random() < 0.45,
    }
    return [
        block._replace(**markup) for block in rng.choices(page, k=rng.randint(1, 4))
    ]


def _random_path(rng: Random) -> int:
    return sum(1 << bit for bit in rng.sample(range(PATH_BITS), rng.randint(0, 5)))
