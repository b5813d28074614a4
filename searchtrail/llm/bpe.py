"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning it is the encoding of its own text. Each prefix of a word therefore has exactly one possible
last token: the one that ends there and is compatible with the last token of the preceding prefix.
Merges are never applied explicitly.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, get, make_valid_utf8, transform, unhex
from tokenizers import Tokenizer

from searchtrail.functions.arrays import constant_array
from searchtrail.llm.batches import (
    as_list,
    broadcast_with_code,
    apply_text_udf,
    utf8_bytes,
)

# Size limit for each of a worker's two caches: encoded chunks and token pair compatibility.
MAX_CACHE_ENTRIES = 280_000

_NO_TOKEN = -1
# Latin and Cyrillic letters, which normalizers and pre-tokenizers handle independently of context.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+")
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, matching the `tokenizers` library.

    `tokenizer_file` is a `tokenizers` JSON file with a byte-level or end-of-word-suffix BPE model,
    and is read only on the driver. Special tokens in a text are recognized; none are added.

    Null and empty texts produce no ids. Texts and words of any length are encoded in linear time,
    without truncation. Rows are encoded independently, so null and duplicate `doc_id` values pass
    through, and empty input produces empty output.
    """
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)
    ids = apply_text_udf(
        "text",
        lambda texts: broadcast_encoder.value.encode(texts),
        pa.list_(pa.int32()),
    )
    return docs.select("doc_id", ids.alias("ids"))


def decode_token_ids(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode token ids to text, including special tokens, matching the `tokenizers` library.

    Null and unknown ids are skipped, and a null array returns null. If the file defines no decoder,
    the raw vocabulary tokens are joined with spaces.
    """
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token |= {added["id"]: added["content"] for added in spec["added_tokens"]}

    def join_tokens(tokens: dict[int, str], separator: str) -> Column:
        lookup = constant_array(
            [tokens.get(i) for i in range(max(tokens) + 1)], "string"
        )
        return array_join(
            transform(ids, lambda token_id: get(lookup, token_id)), separator
        )

    if spec["decoder"] is None:
        return join_tokens(id_to_token, " ")
    if spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {spec['decoder']['type']}")
    # Visible Latin-1 characters map to their own byte; other bytes use code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    char_to_byte = dict(enumerate(remapped_bytes, 0x100))
    id_to_hex = {
        i: token.translate(char_to_byte).encode("latin-1").hex()
        for i, token in id_to_token.items()
    }
    return make_valid_utf8(unhex(join_tokens(id_to_hex, "")).cast("string"))


class SuffixAutomaton:
    """Accepts every substring of the sequences added to it.

    A state represents substrings with the same end positions. `length` is the length of its longest
    substring, and `link` is its suffix link. State 0 represents the empty string.
    """

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, symbols: Sequence[int]) -> int:
        """Add a sequence and return the state that has it as its longest substring."""
        last = 0
        for symbol in symbols:
            if symbol in self.steps[last]:
                last = self._exact_step(last, symbol)
                continue
            state = last
            last = self._new_state({}, 0, self.length[last] + 1)
            while state >= 0 and symbol not in self.steps[state]:
                self.steps[state][symbol] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact_step(state, symbol)
        return last

    def _exact_step(self, state: int, symbol: int) -> int:
        """Return the transition's target, cloning it if it is more than one symbol longer."""
        target = self.steps[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            dict(self.steps[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = clone
            state = self.link[state]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.steps.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1


class WordEncoder:
    """Encodes one word at a time using the BPE `model` from a tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.symbols = {
            token: token_id
            for token, token_id in vocab.items()
            if len(token.removesuffix(self.word_end)) == 1
        }
        self.ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.origin = dict.fromkeys(self.symbols.values(), (-1, _NO_TOKEN, _NO_TOKEN))
        self.tokens = max(vocab.values()) + 1
        self.verdicts: dict[int, bool] = {}

        token_symbols = {token_id: (token_id,) for token_id in self.symbols.values()}
        for rank, pair in enumerate(merges):
            left, right, token = vocab[pair[0]], vocab[pair[1]], vocab["".join(pair)]
            # Skip unreachable tokens: one that BPE can't produce from its own text never occurs.
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self.origin[token] = (rank, left, right)

        self.automaton = automaton = SuffixAutomaton()
        state_to_token = {
            automaton.add(symbols): token for token, symbols in token_symbols.items()
        }
        self.endings: list[tuple[tuple[int, int], ...]] = [()] * len(automaton.steps)
        for state in sorted(
            range(1, len(automaton.steps)), key=automaton.length.__getitem__
        ):
            exact_match = (
                ((state_to_token[state], automaton.length[state]),)
                if state in state_to_token
                else ()
            )
            self.endings[state] = exact_match + self.endings[automaton.link[state]]

    def encode(self, word: str) -> list[int]:
        """Encode a word by finding the last token of each prefix, then backtracking from the end."""
        transitions = self.automaton.steps
        link = self.automaton.link
        length = self.automaton.length
        suffix_tokens = self.endings
        pair_cache = self.verdicts
        vocab_size = self.tokens
        symbols = map(self.symbols.get, [*word[:-1], word[-1:] + self.word_end])

        last_tokens, backpointers = [_NO_TOKEN], [0]
        state = match_length = end = 0
        for end, symbol in enumerate(
            [symbol for symbol in symbols if symbol is not None], 1
        ):
            while symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state][symbol]
            match_length += 1
            for token, size in suffix_tokens[
                state if match_length == length[state] else link[state]
            ]:
                if size == end:
                    break
                pair_key = last_tokens[end - size] * vocab_size + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[end - size], token
                    )
                if is_compatible:
                    break
            last_tokens.append(token)
            backpointers.append(end - size)

        ids = []
        while end:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that two tokens are compatible: no merge ranked below `rank_limit` joins them.

        Undoes each token's merges in reverse order, checking every pair that spans the boundary.
        Ties in rank go to the leftmost merge.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self.origin[left]
            right_rank, right_inner, _ = self.origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False


class TextEncoder:
    """Encodes batches of texts, using the tokenizer's normalizer and pre-tokenizer to split words.

    The automaton is many times larger than the tokenizer file, so it is built lazily on workers.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        empty_vocab_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for token in added_tokens
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            if token[name]
        ]
        if model["type"] != "BPE" or tokenizer.pre_tokenizer is None or unsupported:
            raise ValueError(
                f"only plain BPE with a pre-tokenizer is supported; found {unsupported}"
            )

        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        letters = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(0x500))))
        self.plain = {ord(letter): "".join(self._split(letter)) for letter in letters}
        self.plain[ord(" ")] = "".join(self._split(" a"))[:-1]
        sample_text = f"It's one,  two.\n\n3 words! (More?) {letters}"
        words_per_chunk = [
            self._words(chunk)
            for chunk in _split_into_chunks(pa.array([sample_text]))[0].to_pylist()
        ]
        if sum(words_per_chunk, []) != self._split(sample_text):
            raise ValueError(
                "the tokenizer's words must not reach across spaces or punctuation"
            )

        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.model_json = json.dumps(model)
        self.memo: dict[str, bytes] = {}
        self._word_encoder: WordEncoder | None = None

    @property
    def word_encoder(self) -> WordEncoder:
        """The model's word encoder, built lazily on first access."""
        if self._word_encoder is None:
            self._word_encoder = WordEncoder(json.loads(self.model_json))
        return self._word_encoder

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct chunk only once."""
        chunks, first_chunk_indices = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        for cache in (self.memo, self.word_encoder.verdicts):
            # Frequent entries tend to be inserted early, so evict the newer half of a full cache.
            for _ in range(len(cache) // 2 if len(cache) > MAX_CACHE_ENTRIES else 0):
                cache.popitem()
        get_cached = self.memo.get
        packed = [
            get_cached(chunk) or self._packed_ids(chunk)
            for chunk in as_list(dict_encoded.dictionary)
        ]
        data, offsets = utf8_bytes(
            pa.array(packed, pa.binary()).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            offsets[first_chunk_indices] // 4, data.view(np.int32)
        )

    def _packed_ids(self, chunk: str) -> bytes:
        ids = array("i")
        for part in self.added_pattern.split(chunk):
            if part in self.added:
                ids.append(self.added[part])
            else:
                for word in self._words(part):
                    ids.extend(self.word_encoder.encode(word))
        self.memo[chunk] = packed = ids.tobytes()
        return packed

    def _words(self, chunk: str) -> list[str]:
        return (
            [chunk.translate(self.plain)]
            if _PLAIN_WORD.fullmatch(chunk)
            else self._split(chunk)
        )

    def _split(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


_SPACE = _build_byte_mask(rb"\s")
_LETTER = _build_byte_mask(rb"[A-Za-z]")
_STOP = _build_byte_mask(rb"[,.;:!?]")
# In UTF-8, non-ASCII whitespace always starts with one of these four lead bytes.
_VISIBLE_BYTE_MASK = _build_byte_mask(rb"[^\x00-\x20\xc2\xe1\xe2\xe3]")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe word boundaries; return the chunks and each text's first chunk index.

    Splits occur before the last whitespace preceding a visible character, and between a letter
    and a punctuation mark in `_STOP`.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _SPACE[data[:-1]] & _VISIBLE_BYTE_MASK[data[1:]]
    # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)
