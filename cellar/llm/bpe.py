"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

Merging pairs by rank needs the whole piece of text. The transducer gives the same tokens
while reading byte by byte, by two facts about BPE. The tokens of a text end in exactly one
token that may follow the tokens of what comes before it, and whether a token may follow
another depends on those two alone. While bytes arrive, the token being read may have begun
at several places. Tokens that all these readings share are certain and are emitted; no
token is longer than the vocabulary's longest, which bounds the lookahead.

All readings are followed side by side. Every piece of text begins and ends in the same state,
so each different piece of many texts goes through once, and all of them go together: at each
step arrays hold the state of every reading of every piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cellar.llm.support import slices

# How the rank files' public tokenizer cuts a text into pieces; no token crosses a cut.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NEVER = float("inf")
# Whether a byte may end a character of white space, or begin one.
ENDS_SPACE = np.array([b <= 32 or 127 <= b <= 0xAF for b in range(256)])
BEGINS_SPACE = np.array([b <= 32 or b == 127 or b in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


def spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` onwards, as many as its length says, in one array."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a base64 token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class Transducer:
    """The transducer of a vocabulary.

    Its states are the tokens and their beginnings. ``most`` bounds the pairs of tokens that are
    remembered; beyond it they are found anew.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 600_000) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every token and beginning of one: twice its id, plus 1 if a longer token begins so;
        # -1 for what is no token itself.
        beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.parts = dict.fromkeys(beginnings, -1)
        self.parts |= {token: 2 * rank + (token in beginnings) for token, rank in ranks.items()}
        self.window = 8 * max(map(len, ranks))
        self.most = most
        self.growth: dict[int, tuple[list, list] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        # The same parts as numbered states, 0 before the first byte, those that go on first: the
        # state that each byte leads to (-1: none), and what ``parts`` has for every state.
        ordered = [b"", *sorted(self.parts, key=lambda part: part not in beginnings)]
        states = {part: n for n, part in enumerate(ordered)}
        self.moves = np.full((len(beginnings) + 1, 256), -1, np.int32)
        for part in ordered[1:]:
            self.moves[states[part[:-1]], part[-1]] = states[part]
        self.emits = np.array([-1, *(self.parts[part] for part in ordered[1:])], np.int64)
        # Pairs met lately, each with whether its tokens stay apart, at places given by a hash.
        self.met = np.full(1 << 20, -1, np.int64)

    def _edges(self, token: int) -> tuple[list, list] | None:
        """The parts that stand at the token's left and right end while it is merged, each
        with the rank of the merge that takes it up; None if BPE never makes the token."""
        if token not in self.growth:
            whole = self.tokens[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min(
                    (self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                )
                if rank == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            ends = (left + [(whole, NEVER)], right + [(whole, NEVER)])
            self.growth[token] = ends if len(parts) == 1 else None
        return self.growth[token]

    def _stay_apart(self, before: int, token: int) -> bool:
        ends = self._edges(token)
        if ends is None:
            return False
        if before == -1:
            return True
        ours, theirs = self._edges(before)[1], ends[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ours[i], theirs[j]
            rank = self.ranks.get(a + b, NEVER)
            # Of merges with equal rank the leftmost comes first.
            if rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _read(self, before: int, text: bytes) -> tuple[list, list, list]:
        """For each end in ``text``, the token that ends there and where it began; and the
        places where a token still open at the end may have begun. ``before`` is the token
        that ``text`` comes after, -1 at a piece's start."""
        known, pairs = self.parts.get, self.pairs
        last, begun, places = [before], [0], [0]
        for end in range(1, len(text) + 1):
            found, at, open_ = None, 0, []
            for start in places:
                part = known(text[start:end])
                if part is None:
                    continue
                if part & 1:
                    open_.append(start)
                if found is None and part >= 0:
                    pair = last[start], part >> 1
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self._stay_apart(*pair)
                    if apart:
                        found, at = part >> 1, start
            last.append(found)
            begun.append(at)
            # After a certain token, ends that no open reading leads to have no token.
            places = [*open_, end] if found is not None else open_
        return last, begun, places

    def encode(self, piece: bytes) -> list[int]:
        """The piece's tokens. A long piece gives up its certain tokens along the way."""
        out: list[int] = []
        before, window = -1, self.window
        while True:
            last, begun, places = self._read(before, piece[:window])
            certain = len(last) - 1
            if len(piece) > window:
                # The last place that the ways to all open readings have in common.
                while len(set(places)) > 1:
                    places[places.index(max(places))] = begun[max(places)]
                certain = places[0]
                if not certain:
                    window *= 2
                    continue
            way, at = [], certain
            while at:
                way.append(last[at])
                at = begun[at]
            out += reversed(way)
            if len(piece) <= window:
                return out
            before, piece, window = last[certain], piece[certain:], self.window


    def _all_apart(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """:meth:`_stay_apart` for many pairs."""
        pairs = (before + 1) << 33 | token << 1
        at = (pairs * 0x1E3779B97F4A7C15) >> 33 & (len(self.met) - 1)
        found = self.met[at]
        missing = np.flatnonzero(found | 1 != pairs | 1)
        if len(missing):
            new, which = np.unique(pairs[missing], return_inverse=True)
            firsts, seconds = ((new >> 33) - 1).tolist(), (new >> 1 & 0xFFFFFFFF).tolist()
            new |= np.fromiter(map(self._stay_apart, firsts, seconds), bool, len(new))
            found[missing] = self.met[at[missing]] = new[which]
        return (found & 1).astype(bool)

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in one array, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")
        long = int((lengths > self.window).sum())
        alone = [np.array(self.encode(pieces[i]), np.int64) for i in order[:long]]
        if len(self.pairs) > self.most:
            self.pairs.clear()
        # The others, longest first: those that have a byte at some place are the first so many.
        data = np.frombuffer(b"".join(pieces), np.uint8)
        rest, begins = order[long:], (np.cumsum(lengths) - lengths)[order[long:]]
        sizes = lengths[rest]
        most = int(sizes[0]) if len(sizes) else 0
        last = np.full((most + 1, len(rest)), -2, np.int64)  # -2: no token ends here
        begun = np.zeros((most + 1, len(rest)), np.int64)
        last[0] = -1
        row = start = state = np.zeros(0, np.int64)
        for end in range(1, most + 1):
            longer = int(np.searchsorted(-sizes, -end, "right"))
            new, kept = np.flatnonzero(last[end - 1, :longer] != -2), row < longer
            row = np.concatenate([row[kept], new])
            start = np.concatenate([start[kept], np.full(len(new), end - 1)])
            state = np.concatenate([state[kept], np.zeros(len(new), np.int64)])
            state = self.moves[state, data[begins[row] + end - 1]]
            row, start, state = row[state >= 0], start[state >= 0], state[state >= 0]
            part = self.emits[state]
            whole = np.flatnonzero(part >= 0)
            token = part[whole] >> 1
            apart = self._all_apart(last[start[whole], row[whole]], token)
            whole = whole[apart]
            last[end, row[whole]], begun[end, row[whole]] = token[apart], start[whole]
            longer_too = (part & 1).astype(bool)
            row, start, state = row[longer_too], start[longer_too], state[longer_too]

        # Back from each piece's end, token by token.
        steps, row, at = [], np.arange(len(rest)), sizes
        while len(row := row[at > 0]):
            at = at[at > 0]
            steps.append((row, last[at, row]))
            at = begun[at, row]
        counts = np.zeros(len(pieces), np.int64)
        counts[order[:long]] = [len(ids) for ids in alone]
        counts[rest] = np.bincount(np.concatenate([r for r, _ in steps]), minlength=len(rest)) if steps else 0
        ends = np.cumsum(counts)
        out = np.zeros(counts.sum(), np.int32)
        for i, ids in zip(order[:long], alone):
            out[ends[i] - len(ids) : ends[i]] = ids
        for back, (row, ids) in enumerate(steps, 1):
            out[ends[rest[row]] - back] = ids
        return out, counts


class Utf8Stream:
    """Decode UTF-8 that arrives in chunks cut anywhere, also within characters.

    The state is the unfinished character at the end of the last chunk. Bytes that are no
    UTF-8 become replacement characters.
    """

    def __init__(self) -> None:
        self.unfinished = b""

    def feed(self, chunk: bytes) -> str:
        data = self.unfinished + chunk
        keep = 0
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a first byte: it says how many bytes its character has
                keep = back if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4) else 0
                break
            if byte < 0x80:
                break
        self.unfinished = data[len(data) - keep :]
        return data[: len(data) - keep].decode("utf-8", "replace")

    def end(self) -> str:
        rest, self.unfinished = self.unfinished, b""
        return rest.decode("utf-8", "replace")


class ByteBpe:
    """Encoder and decoder of a rank file's vocabulary, without special tokens.

    Texts are cut into stretches at single spaces, where a piece always begins. Each different
    stretch of the texts at hand is encoded once, up to ``max_words`` of them together. The
    pattern has to cover every character.
    """

    def __init__(self, data: bytes, pattern: str = SPLIT_PATTERN, max_words: int = 100_000) -> None:
        self.transducer = Transducer(read_ranks(data))
        self.tokens = self.transducer.tokens
        self.table = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())
        self.split = regex.compile(pattern).findall
        self.max_words = max_words

    def _encode_stretches(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Those that begin with a space and no other white space are split as one text.
        plain = pc.match_substring_regex(stretches, r"^ [\pL\pN\pP\pS]")
        others = stretches.filter(pc.invert(plain))
        found = [*chain.from_iterable(map(self.split, others.to_pylist()))]
        found += self.split("".join(stretches.filter(plain).to_pylist()))
        pieces = pa.array(found, pa.string())
        order = np.argsort(plain.to_numpy(zero_copy_only=False), kind="stable")
        ends = np.cumsum(pc.binary_length(stretches).to_numpy()[order])
        last = np.searchsorted(np.cumsum(pc.binary_length(pieces).to_numpy()), ends) + 1

        pieces = pieces.dictionary_encode()
        ids, counts = self.transducer.encode_all(pieces.dictionary.cast(pa.binary()).to_pylist())
        at = pieces.indices.to_numpy()
        sums = np.concatenate([[0], np.cumsum(counts[at])[last - 1]])
        begins, sizes = np.empty((2, len(order)), np.int64)
        begins[order], sizes[order] = sums[:-1], np.diff(sums)
        return ids[spans((np.cumsum(counts) - counts)[at], counts[at])][spans(begins, sizes)], sizes

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has; null texts have none."""
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        bounds = np.cumsum(np.concatenate([[0], lengths]))
        text = b"".join(texts.drop_null().cast(pa.binary()).to_pylist())
        data = np.frombuffer(text, np.uint8)
        # A piece begins at every space with a character that isn't white space before or after it.
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        space = np.flatnonzero(data[1:-1] == 32) + 1
        cut[space[~ENDS_SPACE[data[space - 1]] | ~(BEGINS_SPACE[data[space + 1]] | cut[space + 1])]] = True
        cuts = np.flatnonzero(cut)
        buffers = pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text)
        stretches = pa.StringArray.from_buffers(len(cuts) - 1, *buffers).dictionary_encode()
        words = stretches.dictionary
        parts = [self._encode_stretches(words.slice(i, self.max_words)) for i in range(0, len(words), self.max_words)]
        if not parts:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ids, counts = (np.concatenate(part) for part in zip(*parts))
        at = stretches.indices.to_numpy()
        each = counts[at]
        sums = np.cumsum(np.concatenate([[0], each]))[np.searchsorted(cuts, bounds)]
        return ids[spans((np.cumsum(counts) - counts)[at], each)], np.diff(sums)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text], pa.string()))[0]

    def stream(self, ids: Iterable[int], chunk: int = 8192) -> Iterator[str]:
        """Text of the ids, as it becomes certain; an id outside the vocabulary is an error."""
        utf8, ids = Utf8Stream(), list(ids)
        for start in range(0, len(ids), chunk):
            yield utf8.feed(b"".join(map(self.tokens.__getitem__, ids[start : start + chunk])))
        yield utf8.end()

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.stream(ids))

    def decode_all(self, texts: pa.ListArray) -> pa.Array:
        """The texts of many lists of ids; null lists are empty. Their tokens are looked up in one go,
        and only if some text isn't whole UTF-8 are they decoded one after another."""
        tokens = self.table.take(texts.flatten())
        if tokens.null_count:
            raise KeyError("an id is outside the vocabulary")
        ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(texts), 0).to_numpy()]))
        bounds = np.cumsum(np.concatenate([[0], pc.binary_length(tokens).to_numpy()]))[ends]
        data = tokens.buffers()[2]  # all texts, one after another
        found = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), data])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([self.decode(ids or ()) for ids in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _tokenizer(data: bytes) -> ByteBpe:
    """One tokenizer for each vocabulary in a Python worker, kept between tasks."""
    return ByteBpe(data)


def rank_file(path: str | None = None) -> bytes:
    """The bytes of a rank file, by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_documents(
    docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text; none for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in slices(batches):
            ids, counts = bpe.encode_all(batch.column(1))
            ends = np.cumsum(np.concatenate([[0], counts]), dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, text``: the encoded documents with the text that their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in slices(batches):
            texts = bpe.decode_all(batch.column(1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {kind}, ids array<int>, text string"
    )
