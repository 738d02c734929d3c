"""Benchmark decontamination by approximate matching of benchmark items in documents.

By the pigeonhole principle, an approximate match contains at least one of the item's pieces
exactly. All pieces are searched for in one pass, and only the text around a hit is compared with
the item. Most hits are false positives, so each is first prefiltered against its stretch: the group
of a few adjacent pieces that it belongs to.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from loanloom.llm.batches import valid_utf8_text, with_arrow_columns
from loanloom.llm.columns import salted_join, text_or_empty
from loanloom.llm.edit_distance import (
    WORD_BITS,
    character_masks,
    substring_distance,
    substring_distances,
)
from loanloom.llm.folding import from_code_points, normalize_texts
from loanloom.llm.piece_join import (
    PieceBloomFilter,
    find_candidate_pairs,
    build_piece_table,
)
from loanloom.llm.pigeonhole import build_pattern
from loanloom.operators.star import JoinSide, star_join
from loanloom.session import new_scratch_path, materialize

log = logging.getLogger(__name__)

_MATCHES_TYPE = "array<struct<item_id: bigint, distance: int>>"
# Items up to this length may be common phrases.
_MAX_COMMON_ITEM_CHARS = 32
_HIT_BATCH_SIZE = 1 << 14
# The prefilter compares characters by their low byte, which can only add false positives.
_CHARACTER_CLASSES = 256


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add ``matches``: the ``item_id`` and edit ``distance`` of every item that the text contains.

    Texts and items (``item_id``, ``text``) are normalized to case-folded words before comparison.
    An item of m characters matches a substring within ``floor(m * error_rate)`` edits.

    The documents are read once. A benchmark of up to ``block_chars`` is sent to every task, which
    avoids a shuffle. A larger one stays distributed and is joined on piece hits. The result is the
    same, but the join writes one copy of the documents to the shared scratch directory.

    Texts and items that are null or contain no words never match. Duplicate documents each get
    their matches, duplicate items are listed once, and null ids are preserved. Matches are sorted
    by item id. An empty benchmark yields empty lists. Texts are never truncated. An item of fewer
    than eight characters must match exactly, on word boundaries.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    items = items.filter(col("text") != "").distinct()
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_chars > block_chars:
        return _with_joined_matches(
            docs, items, error_rate, -(-total_chars // block_chars)
        )
    return with_arrow_columns(
        docs, _Matcher(items.collect(), error_rate).search, f"matches {_MATCHES_TYPE}"
    )


def find_common_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    max_doc_freq: float = 0.01,
) -> DataFrame:
    """Find items of up to 32 characters that occur in over ``max_doc_freq`` of the distinct texts.

    Such items occur in ordinary text by chance, so they are not evidence of contamination. The
    result has each item's ``text`` and its document count, ``holders``, which is at least two.
    The documents are not read if the benchmark has no short items.
    """
    short_items = (
        benchmark.select("text")
        .filter(F.length("text") <= _MAX_COMMON_ITEM_CHARS)
        .distinct()
    )
    short_items = short_items.withColumn("item_id", xxhash64("text"))
    if short_items.isEmpty():
        return short_items.select("text", lit(0).cast("long").alias("holders"))
    matches_df = with_benchmark_matches(docs.select("text"), short_items, error_rate)
    doc_items = materialize(
        matches_df.select(xxhash64("text"), "matches.item_id").distinct()
    )
    doc_counts = (
        doc_items.select(explode("item_id").alias("item_id")).groupBy("item_id").count()
    )
    common_items = doc_counts.filter(
        col("count") > max(max_doc_freq * doc_items.count(), 1)
    )
    return materialize(
        short_items.join(common_items, "item_id").selectExpr("text", "count AS holders")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Return, unchanged, the rows in which ``with_benchmark_matches`` finds no item.

    Items returned by ``find_common_items`` are ignored and reported in a warning.
    """
    common_items = find_common_items(docs, benchmark, error_rate)
    if examples := [row.text for row in common_items.orderBy(desc("holders")).take(10)]:
        log.warning(
            "ignoring %d items of everyday text, such as %s",
            common_items.count(),
            examples,
        )
        benchmark = benchmark.join(common_items, "text", "left_anti")
    packed_df = docs.select("text", struct("*").alias("row"))
    matches_df = with_benchmark_matches(packed_df, benchmark, error_rate)
    return matches_df.filter(size("matches") == 0).select("row.*")


def _with_joined_matches(
    docs: DataFrame, items: DataFrame, error_rate: float, num_blocks: int
) -> DataFrame:
    """Add ``matches`` by joining on pieces, then verifying each distinct text's candidate items."""
    items = _stored(items.withColumn("item", xxhash64("text")))
    pieces = _stored(build_piece_table(items, error_rate))
    digest = sha2(text_or_empty(), 256).alias("digest")
    packed_df = docs.select(struct("*").alias("row"), "text", digest)
    hits_df = _stored(PieceBloomFilter.of(pieces).with_hits(packed_df).drop("text"))
    candidate_pairs = _stored(find_candidate_pairs(hits_df, pieces))

    # Group by block so a row holds at most one benchmark block, however many candidates a text has.
    candidates_df = (
        salted_join(candidate_pairs, items, "item", "digest")
        .groupBy("digest", pmod("item", lit(num_blocks)).alias("block"))
        .agg(collect_list(struct("item_id", "text")).alias("shortlist"))
    )
    candidate_digests = JoinSide(
        _stored(candidate_pairs.select("digest").distinct()), "digest"
    )
    texts_df = star_join(
        hits_df.select("digest", "row.text"), candidate_digests
    ).distinct()

    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> dict:
        item_lists = (
            [(i["item_id"], i["text"]) for i in row.as_py()] for row in candidates
        )
        results = (
            _Matcher(row, error_rate).search(texts.slice(n, 1))
            for n, row in enumerate(item_lists)
        )
        return {"matches": [result["matches"][0] for result in results]}

    matches_df = (
        texts_df.join(candidates_df, "digest")
        .transform(
            with_arrow_columns,
            verify_candidates,
            f"matches {_MATCHES_TYPE}",
            col("shortlist"),
        )
        .select("digest", explode("matches").alias("match"))
        .groupBy("digest", "match.item_id")
        .agg(F.min("match").alias("match"))
        .groupBy("digest")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    joined_df = star_join(
        hits_df.drop("hits"), JoinSide(_stored(matches_df), "digest", "left")
    )
    matches = coalesce("matches", array().cast(_MATCHES_TYPE))
    return joined_df.select(
        col("row").withField("matches", matches).alias("row")
    ).select("row.*")


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has a known size for join planning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Matcher:
    """Approximate matcher for (id, text) items. Each task builds the index lazily."""

    def __init__(self, items: Iterable[tuple[int | None, str]], error_rate: float):
        ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            ids_by_pattern[build_pattern(text, error_rate)].add(item_id)
        ids_by_pattern.pop(None, None)
        self.patterns = list(ids_by_pattern)
        self.ids = list(ids_by_pattern.values())

    def search(self, texts: pa.Array) -> dict:
        code_points, offsets = normalize_texts(texts.to_pylist())
        text = from_code_points(code_points)
        # Candidate ranges to verify per document and item, with overlapping ranges merged.
        candidate_ranges = defaultdict(list)
        for item, start, hit_start in self._likely_starts(text, code_points):
            doc = int(np.searchsorted(offsets, hit_start, "right")) - 1
            if doc == len(texts):
                continue
            pattern_text, max_edits, whole_words = self.patterns[item]
            low = max(start - max_edits, offsets[doc] + 1 - whole_words)
            high = min(
                start + len(pattern_text) + max_edits, offsets[doc + 1] + whole_words
            )
            ranges = candidate_ranges[doc, item]
            while ranges and low <= ranges[-1][1]:
                prev_low, prev_high = ranges.pop()
                low = min(low, prev_low)
                high = max(high, prev_high)
            ranges.append((low, high))

        min_distances = [{} for _ in range(len(texts))]
        for (doc, item), ranges in candidate_ranges.items():
            pattern_text, max_edits, _ = self.patterns[item]
            distance = min(
                substring_distance(pattern_text, text[a:b]) for a, b in ranges
            )
            for item_id in self.ids[item] if distance <= max_edits else ():
                min_distances[doc][item_id] = min(
                    distance, min_distances[doc].get(item_id, distance)
                )
        return {
            "matches": [
                sorted(matches.items(), key=_nulls_first_key)
                for matches in min_distances
            ]
        }

    def _likely_starts(self, text: str, code_points: np.ndarray) -> Iterator[list[int]]:
        """Yield the item index, implied item start and hit start of hits that pass the prefilter."""
        if not self.patterns:
            return
        automaton, pieces, masks = self._index
        hits = (
            (last_pos, piece_id)
            for last_pos, piece_ids in automaton.iter(text)
            for piece_id in piece_ids
        )
        for batch in batched(hits, _HIT_BATCH_SIZE):
            last_pos, piece_id = np.array(batch).T
            (
                item,
                piece_start,
                piece_end,
                stretch_id,
                stretch_start,
                length,
                max_edits,
            ) = pieces[piece_id].T
            start = last_pos + 1 - piece_end
            low, mask_offsets = (
                start + stretch_start - max_edits,
                stretch_id * _CHARACTER_CLASSES,
            )
            eq_masks = (
                masks.take(
                    mask_offsets
                    + code_points.take(low + step, mode="clip") % _CHARACTER_CLASSES
                )
                for step in range((length + 2 * max_edits).max())
            )
            is_candidate = substring_distances(length, eq_masks) <= max_edits
            yield from np.column_stack([item, start, start + piece_start])[
                is_candidate
            ].tolist()

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
        """The Aho-Corasick automaton of all pieces, per-piece metadata and per-stretch bitmasks."""
        ids_by_piece = defaultdict(list)
        pieces = []
        masks = []
        for item, pattern in enumerate(self.patterns):
            for bounds in pattern.stretches():
                stretch_start = bounds[0][0]
                # Truncating is safe: a prefix needs no more edits than the whole stretch.
                stretch = pattern.text[stretch_start : bounds[-1][1]][:WORD_BITS]
                metadata = len(masks), stretch_start, len(stretch), len(bounds) - 1
                for piece_start, piece_end in bounds:
                    ids_by_piece[pattern.text[piece_start:piece_end]].append(
                        len(pieces)
                    )
                    pieces.append((item, piece_start, piece_end, *metadata))
                masks.append(np.zeros(_CHARACTER_CLASSES, np.uint64))
                for character, bits in character_masks(stretch).items():
                    masks[-1][ord(character) % _CHARACTER_CLASSES] |= np.uint64(bits)
        automaton = ahocorasick.Automaton()
        for piece, piece_ids in ids_by_piece.items():
            automaton.add_word(piece, piece_ids)
        automaton.make_automaton()
        return automaton, np.array(pieces), np.concatenate(masks)


def _nulls_first_key(match: tuple[int | None, int]) -> tuple:
    return match[0] is not None, match[0]
