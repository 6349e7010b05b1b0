"""Encoding and decoding with a SentencePiece model, batched in numpy.

A text is cut into stretches that no piece can cross, and the different
stretches of a batch are encoded together: all stretches with the same number of
symbols form one matrix, every neighbouring pair is looked up in the sorted keys
of joinable pairs, and each row joins its best pair and moves on to the matrix of
the next smaller width.  This follows the merge order of byte-pair models, so
the ids equal those of the model's own library.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MARK = "▁"  # stands for a space within pieces
_STRETCH = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")
_WIDEST = 64  # stretches with more symbols are joined one by one through a heap
_REMEMBERED = 300_000


class PieceModel:
    """Pieces, their scores, and every pair of symbols that joins to a piece."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only byte-pair models without character normalisation are supported")
        kinds = proto.SentencePiece
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        scores = [p.score for p in proto.pieces]
        byte_pieces = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.byte_ids = [byte_pieces.get(b, self.unknown) for b in range(256)]
        # Symbols are pieces, and single characters that are no piece themselves but occur in one.
        self.symbols = dict(normal)
        for piece in normal:
            for char in piece:
                self.symbols.setdefault(char, len(proto.pieces) + len(self.symbols))
        self.pieces = len(proto.pieces)
        # The symbol of every character, by code point.
        self.characters = np.full(0x110000, -1, np.int64)
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = i
        self.widths = [0] * self.pieces
        for piece, i in normal.items():
            self.widths[i] = len(piece)
        self.joins: dict[tuple[int, int], tuple[float, int]] = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    self.joins[left, right] = (scores[i], i)
        pairs = sorted((left << 32 | right, score, i) for (left, right), (score, i) in self.joins.items())
        self.keys = np.array([k for k, _, _ in pairs], np.int64)
        self.scores = np.array([s for _, s, _ in pairs])
        self.joined = np.array([i for _, _, i in pairs], np.int64)
        self.bytes = [
            bytes([int(p.piece[1:-1], 16)])
            if p.type == kinds.BYTE
            else b""
            if p.type == kinds.CONTROL
            else " ⁇ ".encode()
            if p.type == kinds.UNKNOWN
            else p.piece.replace(_MARK, " ").encode()
            for p in proto.pieces
        ]

    def _final(self, symbols: list[int], text: str) -> bytes:
        """Ids of joined symbols; characters that are no piece become their bytes."""
        ids: list[int] = []
        at = 0
        for symbol in symbols:
            if 0 <= symbol < self.pieces:
                ids.append(symbol)
                at += self.widths[symbol]
            else:
                ids += [self.byte_ids[b] for b in text[at].encode("utf-8", "replace")]
                at += 1
        return np.array(ids, "<i4").tobytes()

    def _join_long(self, symbols: list[int]) -> list[int]:
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple[float, int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            found = self.joins.get((symbols[left], symbols[right]))
            if found:
                heapq.heappush(queue, (-found[0], left, right, symbols[left], symbols[right], found[1]))

        for k in range(len(symbols) - 1):
            offer(k, k + 1)
        while queue:
            _, left, right, a, b, joined = heapq.heappop(queue)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left], symbols[right] = joined, -2
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [s for s in symbols if s != -2]

    def encode(self, stretches: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each stretch."""
        out = [b""] * len(stretches)
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        by_width: dict[int, list[int]] = defaultdict(list)
        for k, text in enumerate(stretches):
            if len(text) > _WIDEST:
                out[k] = self._final(self._join_long([self.symbols.get(c, -1) for c in text]), text)
            else:
                by_width[len(text)].append(k)
        for width, rows in by_width.items():
            points = "".join([stretches[k] for k in rows]).encode("utf-32-le", "surrogatepass")
            symbols = self.characters[np.frombuffer(points, "<u4")]
            waiting[width].append((np.array(rows), symbols.reshape(-1, width)))
        for width in range(max(by_width, default=0), 0, -1):
            if width not in waiting:
                continue
            groups = waiting.pop(width)
            rows = np.concatenate([r for r, _ in groups])
            matrix = np.concatenate([m for _, m in groups])
            if width > 1:
                left, right = matrix[:, :-1], matrix[:, 1:]
                keys = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                score = np.where(self.keys[at] == keys, self.scores[at], -np.inf)
                best = score.argmax(axis=1)
                line = np.arange(len(rows))
                joins = score[line, best] > -np.inf
                if joins.any():
                    line, best = line[joins], best[joins]
                    smaller = matrix[joins]
                    smaller[np.arange(len(line)), best] = self.joined[at[line, best]]
                    keep = np.arange(width)[None, :] != best[:, None] + 1
                    waiting[width - 1].append((rows[joins], smaller[keep].reshape(-1, width - 1)))
                    rows, matrix = rows[~joins], matrix[~joins]
            plain = ((matrix >= 0) & (matrix < self.pieces)).all(axis=1)
            ids = matrix.astype("<i4").tobytes()
            for line, k in enumerate(rows.tolist()):
                out[k] = ids[4 * width * line : 4 * width * (line + 1)]
            for line in np.flatnonzero(~plain).tolist():
                out[rows[line]] = self._final(matrix[line].tolist(), stretches[rows[line]])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model of a file, loaded once per worker process."""
    return PieceModel(path)


def encode_texts(texts: list[str | None], model: PieceModel, known: dict[str, bytes]) -> list[np.ndarray]:
    """Ids of whole texts; ``known`` remembers stretches between calls."""
    cut = [_STRETCH.findall(_MARK + t.replace(" ", _MARK)) if t else [] for t in texts]
    if len(known) > _REMEMBERED:
        known.clear()
    new = list({s for stretches in cut for s in stretches if s not in known})
    known.update(zip(new, model.encode(new), strict=True))
    return [np.frombuffer(b"".join(map(known.__getitem__, stretches)), "<i4") for stretches in cut]


def encode_and_decode(df: DataFrame, id_column: str, text_column: str, model_path: str) -> DataFrame:
    """Ids of every whole text, and the text that decoding them gives back.

    Returns id, ``n_tokens``, ``ids``, ``decoded`` and ``same`` (whether decoding
    gave the text back).  A null or empty text has no ids and decodes to an empty
    one; repeated rows are encoded one by one.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_model(model_path), {}
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = encode_texts(texts, model, known)
                decoded = [model.decode(i.tolist()) for i in ids]
                bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(bounds, np.concatenate(ids).astype(np.int32)),
                        pa.array(decoded, pa.string()),
                        pa.array([a == b for a, b in zip(texts, decoded, strict=True)], pa.bool_()),
                    ],
                    names=[id_column, "n_tokens", "ids", "decoded", "same"],
                )

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_tokens long, ids array<int>, decoded string, same boolean"
    return df.select(id_column, text_column).mapInArrow(code, schema)
