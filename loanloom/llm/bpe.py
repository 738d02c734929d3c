"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenated text yields the same two tokens. Each prefix of a word
therefore has a unique last token: the one that ends there and is compatible with the preceding
last token. An Aho-Corasick automaton finds the tokens ending at each position, and backtracking
recovers the ids. Merges are never applied, and the runtime is linear in the word length. See
Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

import json
import os
import struct
from collections.abc import Callable
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from loanloom.llm.batches import to_list_array, lengths_to_offsets, with_arrow_columns

# The base alphabet has 512 symbols: the 256 bytes and their end-of-word variants.
_WORD_END_OFFSET = 256
# Only Latin text can be normalised by lowercasing alone, regardless of the Unicode version.
_NON_LATIN_PATTERN = r"[^\x00-\x{24F}]"
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 64
_SLICE_BYTES = 1 << 22


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class MergeTable:
    """BPE tokens as symbol strings, indexed by rank: base symbols first, then merges."""

    def __init__(self, symbols: list[str], merges: list[tuple[int, int]]):
        self._parts = [None] * len(symbols) + merges
        self._merged = {pair: rank for rank, pair in enumerate(merges, len(symbols))}
        token_strings = list(symbols)
        for left, right in merges:
            token_strings.append(token_strings[left] + token_strings[right])
        self._lengths = [len(token_string) for token_string in token_strings]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        reachable = []
        for rank, parts in enumerate(self._parts):
            # A token is unreachable if an earlier merge always splits its text differently.
            parts_reachable = not parts or all(reachable[part] for part in parts)
            reachable.append(
                parts_reachable and (not parts or self._compatible(*parts, rank))
            )
            if reachable[rank]:
                self._automaton.add_word(token_strings[rank], rank)
        self._automaton.make_automaton()
        self._forget_verdicts()

    def encode(self, word: str) -> list[int]:
        """Encode a word as a list of token ranks."""
        if self._verdict_count > _MAX_CACHE_ENTRIES:
            self._forget_verdicts()
        lengths = self._lengths
        cache = self._verdicts
        last_tokens = []
        prefix_length = 0
        for end, token in self._automaton.iter(word):
            if end < prefix_length:
                continue
            if end >= lengths[token]:
                previous = last_tokens[end - lengths[token]]
                if (is_compatible := cache[token].get(previous)) is None:
                    is_compatible = self._compatible(previous, token, len(lengths))
                    cache[token][previous] = is_compatible
                    self._verdict_count += 1
                if not is_compatible:
                    continue
            last_tokens.append(token)
            prefix_length += 1
        tokens, end = [], len(word) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        return tokens[::-1]

    def _forget_verdicts(self) -> None:
        """Reset the per-token cache of compatibility checks against preceding tokens."""
        self._verdicts, self._verdict_count = [{} for _ in self._lengths], 0

    def _compatible(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the merges that built the tokens, latest first. At each step, a merge across the
        boundary must rank after the merge that consumed either side. The leftmost merge wins ties.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left > right:
                if not (parts := self._parts[left]):
                    return True
                rank_limit, left = left, parts[1]
            else:
                if not (parts := self._parts[right]):
                    return True
                rank_limit, right = right + 1, parts[0]
        return False


class WordBpe:
    """BPE tokenizer for ``tokenizers`` files that lowercase, drop whitespace and mark word ends.

    The file is read on the driver and serialised with the tasks. Each task builds its own index.
    """

    def __init__(self, path: str | os.PathLike):
        self._source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._source)
        normalizers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        self._word_end = config["model"].get("end_of_word_suffix")
        if (
            normalizers != ["NFC", "Replace", "Lowercase"]
            or not self._word_end
            or config["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_line_end = regex.compile(rf"\n|{word_pattern}")
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = regex.compile(r"(\L<names>)", names=list(self._special_ids))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Special tokens in a text are recognised; none are added."""

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            return _flat_map_distinct(self._words_of(chunks), self._ids_of_words)

        return _flat_map_distinct(pc.ascii_split_whitespace(texts), encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to space-separated token strings, skipping unknown and null ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._names))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        return pc.binary_join(
            to_list_array(self._names.take(flat_ids[in_vocab]), offsets), " "
        )

    @cached_property
    def _names(self) -> pa.Array:
        vocab = json.loads(self._source)["model"]["vocab"] | self._special_ids
        return pa.array(sorted(vocab, key=vocab.get))

    def _words_of(self, chunks: pa.Array) -> pa.ListArray:
        """Split each ASCII-whitespace-delimited chunk into normalised words."""
        needs_fallback = pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
        for special_token in self._special_ids:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        # Fast path: split the other chunks in one regex pass, with a newline terminating each.
        lines = "\n".join(
            [*chunks.filter(pc.invert(needs_fallback)).to_numpy(False), ""]
        )
        matches = pa.array(self._word_or_line_end.findall(lines.lower()), pa.string())
        is_end = pc.equal(matches, "\n").to_numpy(False)
        fast_words = to_list_array(
            matches.filter(~is_end), np.append(0, np.cumsum(~is_end)[is_end])
        )
        fallback_words = map(
            self._split_by_own_rules, chunks.filter(needs_fallback).to_pylist()
        )
        words = pa.concat_arrays(
            [fast_words, pa.array(fallback_words, fast_words.type)]
        )
        return words.take(
            np.argsort(np.argsort(needs_fallback.to_numpy(False), kind="stable"))
        )

    def _split_by_own_rules(self, chunk: str) -> list[str]:
        """Split a chunk using the tokenizer file's normalizer and pre-tokenizer.

        Special tokens are marked with a leading space, which cannot occur in a regular word.
        """
        (tokenizer, char_to_byte), words = self._rules, []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(" " + part)
            else:
                splits = tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(part)
                )
                words += (
                    bytes(map(char_to_byte.get, word)).decode() for word, _ in splits
                )
        return words

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        packed = list(
            map(self._packed_ids.__getitem__, words.cast(pa.binary()).to_numpy(False))
        )
        offsets = lengths_to_offsets(list(map(len, packed))) // 4
        return to_list_array(np.frombuffer(b"".join(packed), "<i4"), offsets)

    @cached_property
    def _rules(self) -> tuple[Tokenizer, dict[str, int]]:
        config = json.loads(self._source)
        config["model"] |= {"vocab": {}, "merges": []}
        return Tokenizer.from_str(json.dumps(config)), _byte_alphabet()

    @cached_property
    def _packed_ids(self) -> "_Remembered":
        table, rank_to_id = _build_merge_table(
            json.loads(self._source)["model"], self._word_end
        )
        special_ids = self._special_ids

        def encode_word(word: bytes) -> bytes:
            if word.startswith(b" "):
                return struct.pack("<i", special_ids[word[1:].decode()])
            ranks = table.encode(
                word[:-1].decode("latin-1") + chr(_WORD_END_OFFSET + word[-1])
            )
            return struct.pack(f"<{len(ranks)}i", *map(rank_to_id.__getitem__, ranks))

        return _Remembered(encode_word)


def with_token_ids(docs_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add ``token_ids``, identical to the result of applying merges in order to the full text.

    Null, empty and blank texts have no ids. Duplicate rows get identical ids, and an empty input
    returns no rows.
    """

    def encode(texts: pa.Array) -> dict:
        return {"token_ids": tokenizer.encode(texts)}

    return with_arrow_columns(
        docs_df, encode, "token_ids array<int>", slice_bytes=_SLICE_BYTES
    )


def with_decoded(encoded_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. Null or empty ids decode to an empty string."""
    decode_udf = arrow_udf(lambda ids: tokenizer.decode(ids), "string")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def with_round_trip(docs_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add ``token_ids``, ``decoded`` and a checksum of the ids in a single pass.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, the format a trainer reads.
    """

    def round_trip(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        digests = [
            sha256(row_ids.values.to_numpy().astype("<u4")).hexdigest()
            for row_ids in ids
        ]
        return {
            "token_ids": ids,
            "ids_sha256": digests,
            "decoded": tokenizer.decode(ids),
        }

    schema = "token_ids array<int>, ids_sha256 string, decoded string"
    return with_arrow_columns(docs_df, round_trip, schema, slice_bytes=_SLICE_BYTES)


def _flat_map_distinct(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.Array:
    """Flat-map ``expand`` over each list, evaluating each distinct value only once."""
    values = lists.flatten().dictionary_encode()
    expanded = expand(values.dictionary).take(values.indices)
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return to_list_array(
        expanded.flatten(),
        lengths_to_offsets(expanded.value_lengths().to_numpy())[offsets],
    )


class _Remembered(dict):
    """Memoisation cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes:
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = value
        return value


def _build_merge_table(
    model: dict, word_end_suffix: str
) -> tuple[MergeTable, list[int]]:
    """Build the model's merge table and the mapping from rank to token id."""
    base_tokens = [
        char + suffix for suffix in ("", word_end_suffix) for char in _byte_alphabet()
    ]
    ranks = {token: rank for rank, token in enumerate(base_tokens)}
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in ranks or right not in ranks or left + right in ranks:
            raise ValueError(
                f"the merge {merge} does not make a new token of two earlier ones"
            )
        merges.append((ranks[left], ranks[right]))
        ranks[left + right] = len(ranks)
    table = MergeTable([chr(symbol) for symbol in range(len(base_tokens))], merges)
    return table, [model["vocab"][token] for token in ranks]


def _byte_alphabet() -> dict[str, int]:
    """Return the byte-level BPE mapping from characters to bytes 0-255, in byte order."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {chr(256 + remapped.index(b) if b in remapped else b): b for b in range(256)}
