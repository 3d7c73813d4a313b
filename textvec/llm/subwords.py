"""SentencePiece BPE encoding and decoding as a parallel max-plus scan.

A sequence of pieces is the BPE encoding of its text exactly when every two
neighbours are: merging their joined text gives back the same two. So the
encoding is the one path of score 0 in a graph whose steps score 0 where
neighbours fit and minus infinity where they don't. A giant text is cut into
chunks anywhere. Each chunk gives a transfer matrix from the states at its left
edge to those at its right edge; a state is the piece that reaches over the edge
and how far. Only the finite entries are kept. The matrices combine associatively
into every chunk's entry state, from which each chunk is traced on its own.

No piece goes on after a word's end, so words are independent stretches of the
path, and a worker keeps those it has traced.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.session import materialize

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
START = ("", 0)
#: Up to this many characters, merging a word outright is faster than tracing its path; both give the same pieces.
SHORT = 64


class Pieces:
    """The pieces of a model and which of them may stand side by side."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        plain = [i for i in range(len(self.texts)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.scores = {self.texts[i]: sp.get_score(i) for i in plain}
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(len(self.texts)) if sp.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = sp.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        self.by_words = not any(SPACE in t.lstrip(SPACE) for t in self.ids)
        self.fitting: dict[tuple[str, str], bool] = {}
        self.traced: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """BPE by its definition, for short texts: merge the best pair, leftmost first."""
        parts, score, none = list(text), self.scores.get, float("-inf")
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > none:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], none)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``; at the start of a text ``left`` is empty."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > 1_000_000:
                self.fitting.clear()
            known = self.fitting[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def path(self, text: str, left: str = "", start: int = 0, end: int | None = None) -> list[str] | None:
        """The pieces from ``start`` to ``end`` that follow ``left``; None if there is no such path.
        A place is reached by one piece at most, so a place that led nowhere is not tried again."""
        end = len(text) if end is None else end
        ids, fits, longest = self.ids, self.fits, self.longest
        found, dead, at, reach = [], set(), start, min(longest, end - start)
        while at < end:
            last = found[-1] if found else left
            for size in range(reach, 0, -1):
                piece = text[at : at + size]
                if (piece in ids or size == 1) and at + size not in dead and fits(last, piece):
                    found.append(piece)
                    at += size
                    reach = min(longest, end - at)
                    break
            else:
                if not found:
                    return None
                dead.add(at)
                reach = len(found.pop()) - 1
                at -= reach + 1
        return found

    def numbers(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; characters outside the vocabulary become their bytes."""
        out = []
        for piece in pieces:
            number = self.ids.get(piece)
            if number is not None:
                out.append(number)
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode("utf-8", "surrogatepass"))
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text that begins and ends at the edges of words."""
        if not self.by_words:
            return self.numbers(self.path(text) or [])
        out, traced = [], self.traced
        for unit in UNIT.findall(text):
            numbers = traced.get(unit)
            if numbers is None:
                if len(traced) > 500_000:
                    traced.clear()
                pieces = self.merged(unit) if len(unit) <= SHORT else self.path(unit)
                numbers = traced[unit] = tuple(self.numbers(pieces))
            out += numbers
        return out

    def edges(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """The first and last place from ``start`` to ``end`` where a word begins after another ended."""
        if not self.by_words:
            return None
        first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, max(start, 1), end)
        if first is None:
            return None
        last = end
        while not (text[last - 1] == SPACE and text[last - 2] != SPACE):
            last -= 1
        return first.start(), last - 1

    def transfer(self, text: str, begin: int, end: int, last: bool) -> list[tuple[str, int, str, int]]:
        """The finite entries (piece, over, piece, over) of the matrix of the chunk
        ``text[begin:end]``; around it ``text`` holds as much as the longest piece."""
        ways_in = [START] if begin == 0 else [
            (text[begin + over - size : begin + over], over)
            for over in range(self.longest) for size in range(over + 1, self.longest + 1)
            if size == 1 or text[begin + over - size : begin + over] in self.ids
        ]
        overs = [0] if last else range(min(self.longest, len(text) - end + 1))
        middle = self.edges(text, begin + self.longest, end)

        def ways_out(left: str, start: int) -> list[tuple[str, int]]:
            paths = ((over, self.path(text, left, start, end + over)) for over in overs)
            return [(path[-1], over) for over, path in paths if path and len(path[-1]) > over]

        if middle is None:
            return [(*way, *out) for way in ways_in for out in ways_out(way[0], begin + way[1])]
        outs = ways_out("", middle[1])
        return [(*way, *out) for way in ways_in if self.path(text, way[0], begin + way[1], middle[0]) for out in outs]

    def trace(self, text: str, begin: int, end: int, piece: str, over: int, out_over: int) -> list[int]:
        """Ids of the chunk's own pieces between its entry and exit states."""
        middle = self.edges(text, begin + self.longest, end)
        if middle is None:
            return self.numbers(self.path(text, piece, begin + over, end + out_over))
        head = self.path(text, piece, begin + over, middle[0])
        return self.numbers(head) + self.encode(text[middle[0] : middle[1]]) + self.numbers(self.path(text, "", middle[1], end + out_over))


def combined(first, then):
    """The max-plus product of two matrices given by their finite entries."""
    onward: dict = {}
    for a, i, b, j in then:
        onward.setdefault((a, i), []).append((b, j))
    return sorted({(a, i, *out) for a, i, b, j in first for out in onward.get((b, j), ())})


def pieces_of(model: bytes) -> Pieces:
    """The model's pieces, kept with their traced words for the life of a worker process."""
    import sys
    import types
    from hashlib import sha256

    holder = sys.modules.setdefault("_textvec_subwords", types.ModuleType("_textvec_subwords"))
    key = sha256(model).hexdigest()
    if getattr(holder, "key", None) != key:
        holder.pieces, holder.key = Pieces(model), key
    return holder.pieces


ENTRIES = "array<struct<a:string,i:int,b:string,j:int>>"


def scanned(matrices: DataFrame, block: int = 256) -> DataFrame:
    """Rows (row, chunk, piece, over, out_over): the states between which each chunk of
    a text is traced. ``matrices`` has (row, chunk, entries). Blocks of chunks are combined
    first, so no task holds more than a block or one text's blocks."""
    import pandas as pd

    entries = lambda cell: [(e["a"], e["i"], e["b"], e["j"]) for e in cell]

    def product(key, rows):
        total = None
        for cell in rows.sort_values("chunk")["entries"]:
            total = entries(cell) if total is None else combined(total, entries(cell))
        return pd.DataFrame({"row": [key[0]], "chunk": [key[1]], "entries": [[dict(zip("aibj", e)) for e in total]]})

    def walk(rows):
        """From the known entry and exit of a run of chunks, those of each chunk."""
        rows = rows.sort_values("chunk")
        cells = [entries(c) for c in rows["entries"]]
        state, goal = (rows["piece"].iloc[0], rows["over"].iloc[0]), (rows["end_piece"].iloc[0], rows["end_over"].iloc[0])
        reached = [{state: None}]
        for cell in cells:
            reached.append({(b, j): (a, i) for a, i, b, j in cell if (a, i) in reached[-1]})
        goal = goal if goal[1] >= 0 else next(iter(reached[-1]))
        states = [goal]
        for level in reversed(reached[1:]):
            states.append(level[states[-1]])
        states.reverse()
        out = rows[["row", "chunk"]].copy()
        out["piece"], out["over"] = [s[0] for s in states[:-1]], [s[1] for s in states[:-1]]
        out["end_piece"], out["end_over"] = [s[0] for s in states[1:]], [s[1] for s in states[1:]]
        return out

    states = "row long, chunk long, piece string, over int, end_piece string, end_over int"
    blocks = matrices.withColumn("block", F.floor(F.col("chunk") / block))
    outer = blocks.groupBy("row", "block").applyInPandas(product, f"row long, chunk long, entries {ENTRIES}")
    whole = outer.select("*", F.lit("").alias("piece"), F.lit(0).alias("over"), F.lit("").alias("end_piece"), F.lit(-1).alias("end_over"))
    by_block = whole.groupBy("row").applyInPandas(walk, states).withColumnRenamed("chunk", "block")
    return blocks.join(by_block, ["row", "block"]).groupBy("row", "block").applyInPandas(walk, states)


def encode_texts(docs: DataFrame, model_path: str, chunk: int = 1 << 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``ids``, the text's piece ids, as SentencePiece gives
    them for a BPE model that leaves texts as they are but for a leading space.

    Null and empty texts have no ids. Texts of over two ``chunk`` characters are cut into
    chunks that are encoded by different tasks; repeated rows are encoded one by one.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    giant = F.length("text") >= 2 * chunk
    marked = lambda text: SPACE + text.replace(" ", SPACE)

    def lists(values):
        import numpy as np
        import pyarrow as pa

        ends = np.cumsum([0, *map(len, values)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(values), np.int32, ends[-1])))

    def whole(batches):
        import pyarrow as pa

        pieces = pieces_of(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [pieces.encode(marked(t)) if t else [] for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), lists(ids)], names=["id", "ids"])

    kind = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    short = rows.filter(~giant).mapInArrow(whole, kind)

    def cut(batches):
        import pyarrow as pa

        margin = pieces_of(model).longest
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = marked(text.as_py())
                count = len(text) // chunk
                for i in range(count):
                    begin, end = i * chunk, (i + 1) * chunk if i + 1 < count else len(text)
                    low = max(0, begin - margin)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row], pa.int64()), pa.array([i], pa.int64()), pa.array([text[low : end + margin]]),
                         pa.array([begin - low], pa.int32()), pa.array([end - low], pa.int32()), pa.array([i + 1 == count])],
                        names=["row", "chunk", "text", "begin", "end", "last"],
                    )

    def matrix(frames):
        pieces = pieces_of(model)
        for frame in frames:
            found = [pieces.transfer(t, b, e, last) for t, b, e, last in zip(frame["text"], frame["begin"], frame["end"], frame["last"])]
            yield frame[["row", "chunk"]].assign(entries=[[dict(zip("aibj", entry)) for entry in f] for f in found])

    def traced(frames):
        pieces = pieces_of(model)
        for frame in frames:
            columns = (frame[c] for c in ("text", "begin", "end", "piece", "over", "end_over"))
            yield frame[["row", "chunk"]].assign(ids=[pieces.trace(*values) for values in zip(*columns)])

    giants = materialize(rows.filter(giant).withColumn("row", F.monotonically_increasing_id()), "giant_texts")
    if giants.isEmpty():
        return short.withColumnRenamed("id", id_col)
    chunks = giants.select("row", "text").mapInArrow(cut, "row long, chunk long, text string, begin int, end int, last boolean")
    chunks = materialize(chunks.repartition("row", "chunk"), "text_chunks")
    matrices = materialize(chunks.mapInPandas(matrix, f"row long, chunk long, entries {ENTRIES}"), "transfer_matrices")
    ids = chunks.join(scanned(matrices), ["row", "chunk"]).mapInPandas(traced, "row long, chunk long, ids array<int>")
    ordered = ids.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    long = giants.select("row", "id").join(ordered, "row").select("id", F.flatten("parts.ids").alias("ids"))
    return short.union(long).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (id, ids) with ``text``, the text its ids stand for; null ids give an empty text."""
    with open(model_path, "rb") as f:
        model = f.read()

    def decode(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        pieces = pieces_of(model)
        table = pa.array([bytes([pieces.byte_of[i]]) if i in pieces.byte_of else t.encode() for i, t in enumerate(pieces.texts)])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(1)
                ends = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(ids.flatten())), b"")
                texts = [text.decode("utf-8", "replace").replace(SPACE, " ")[1:] for text in joined.to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[id_col, "ids", "text"])

    rows = encoded.select(id_col, "ids")
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))
