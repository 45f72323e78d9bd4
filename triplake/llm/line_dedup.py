"""Remove repeated and slightly changed lines from documents.

Lines are normalised and summarised by SimHash. Their words are dealt out to blocks,
each with a SimHash of its own, so that a changed word spoils at most two blocks
and similar lines still share another one (the pigeonhole principle). Lines that
meet in a block are compared by a SimHash of the whole line. Only for those near
another one are texts read and compared by edit distance. Each connected group
keeps only its first line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.groups import connected, in_cells, marked, possible
from triplake.llm.words import NOT_SPACE, document_key
from triplake.session import materialize, temporary_folders, text_batches

MIN_CHARS = 12  # after normalisation; shorter lines (headings, list marks) are structure and always stay
CHANGED = 10  # percent of the longer line that edits may change
NEAR = 40  # differing bits of 128; unrelated lines differ in half the bits, and hardly ever in less than five sixteenths
BLOCKS = 8  # SimHash blocks of a line at most, each of about three to six words
FEWEST, WORDS = 4, 3  # a line's words are dealt to 4, 8, 16 ... blocks, so that each gets at least this many
MEMBERS = 2000  # lines of one block that are compared in one task
SMALL = 16  # lines of one block up to which a pair that shares several blocks is compared in only one of them
LETTERS = 32  # groups of characters that are counted to rule lines out before their edit distance is taken
CONTENT = 5  # bytes from which a word counts in both summaries; common short words would make unrelated lines alike
FEW = 4  # with fewer of these words, all words of the line count
UNBROKEN = 40  # bytes from which a word of another alphabet is taken for text written without blanks
#: UTF-8 bytes after normalisation: ASCII letters and digits, line ends and all other alphabets stay, the rest becomes blank.
PLAIN = bytes(c if c > 127 or c == 10 or chr(c).isalnum() else 32 for c in range(256))


def normal_lines(text: str) -> list[list[bytes]]:
    """UTF-8 words of every line, A to Z in lower case, without ASCII punctuation."""
    return [line.split() for line in text.encode("utf-8", "surrogatepass").lower().translate(PLAIN).split(b"\n")]


def characters(words: list[bytes]) -> int:
    return len(b" ".join(words).decode("utf-8", "replace"))


def _identity(line: bytes) -> bytes:
    return hashlib.blake2b(line, digest_size=16).digest()


def _pieces(word: bytes) -> list[bytes]:
    """The word itself, or all runs of three characters of a text without blanks."""
    if len(word) < UNBROKEN or word.isascii():
        return [word]
    text = word.decode("utf-8", "surrogatepass")
    return [text[i:i + 3].encode("utf-8", "surrogatepass") for i in range(len(text) - 2)]


def counted_words(words: list[bytes]) -> list[bytes]:
    """The words that summarise a line: its longer ones if there are enough."""
    if len(max(words, key=len)) >= UNBROKEN:
        words = [p for w in words for p in _pieces(w)]
    longer = [w for w in words if len(w) >= CONTENT]
    return longer if len(longer) >= FEW else words


def word_hashes(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the counted words of all lines in a row, and how many each line has."""
    lines = [counted_words(ws) for ws in lines]
    sizes = np.array([len(w) for w in lines])
    return pd.util.hash_array(np.fromiter((w for ws in lines for w in ws), object, sizes.sum()), categorize=False), sizes


def simhashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit SimHash for each run of hashes: for each bit, what most of them have there."""
    starts = np.cumsum(sizes) - sizes
    # eight counters of one byte share a 64-bit lane, so parts end after 255 words
    parts = np.repeat(starts, -(-sizes // 255))
    parts += 255 * (np.arange(len(parts)) - np.searchsorted(parts, parts))
    ones = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    ones = np.add.reduceat(ones, parts, axis=0).view(np.uint8)
    ones = np.add.reduceat(ones, np.searchsorted(parts, starts), axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(np.uint64)[:, 0]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def simhash_blocks(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """SimHash blocks of all lines: number of the line, block.

    A word's hash chooses its block among 4, 8, 16 ... by the length of the line; the first
    eight that hold two words or more count. Lengths near a step are dealt both ways, and
    short lines twice, since they have few blocks.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    steps = [FEWEST << np.maximum(np.log2(np.maximum(sizes * near, 1) / (FEWEST * WORDS)), 0).astype(np.int64) for near in (0.95, 1.06)]
    lines, blocks = [], []
    for deal, counts in enumerate((steps[0], np.where(steps[1] != steps[0], steps[1], 0), np.where(steps[0] == FEWEST, FEWEST, 0))):
        own = counts[line]
        block = (hashes >> np.uint64(20 if deal == 2 else 40)).astype(np.int64) % np.maximum(own, 1)
        place = (line * BLOCKS + block)[taken := (own > 0) & (block < BLOCKS)]
        order = np.argsort(place, kind="stable")
        places, n = np.unique(place, return_counts=True)
        if len(places):
            kind = (places % BLOCKS + (counts[places // BLOCKS] + (deal == 2)) * BLOCKS).astype(np.uint64)
            several = n > 1
            lines.append((places // BLOCKS)[several])
            blocks.append((_mixed(simhashes(hashes[taken][order], n)) + _mixed(kind + np.uint64(1)))[several])
    return np.concatenate(lines), np.concatenate(blocks)


def _summarise(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for at in range(0, part.num_rows, 100):
            rows, numbers, ids, lines = [], [], [], []
            for row, text in enumerate(part["text"].slice(at, 100).to_pylist(), at):
                for number, words in enumerate(normal_lines(text) if text else ()):
                    line = b" ".join(words)
                    if len(line) >= MIN_CHARS and (line.isascii() or characters(words) >= MIN_CHARS):
                        rows.append(row)
                        numbers.append(number)
                        ids.append(_identity(line))
                        lines.append(words)
            if lines:
                hashes, sizes = word_hashes(lines)
                line, blocks = simhash_blocks(hashes, sizes)
                ends = np.cumsum([0, *np.bincount(line, minlength=len(lines))])
                blocks = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(blocks[np.argsort(line, kind="stable")].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.binary()), part["doc_id"].take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(simhashes(hashes, sizes).view(np.int64)),
                    pa.array(simhashes(_mixed(hashes), sizes).view(np.int64)), blocks], ["id", "doc_id", "line", "s1", "s2", "blocks"])


def _normalise(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        lines = [b" ".join(normal_lines(x)[0]) for x in part["words"]]
        part["words"] = [x.decode("utf-8", "replace") for x in lines]
        yield part[[_identity(x) == i for x, i in zip(lines, part["id"], strict=True)]]  # another text can have the same document id


def _line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``id`` and normalised ``words`` of the given distinct lines, read from the document that has each first."""
    wanted = lines.select("id", F.xxhash64("first.doc_id", "first.line").alias("place"))
    every = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    texts = possible(every.select(F.xxhash64("doc_id", "line").alias("place"), "words"), "place", wanted.select("place")).join(wanted, "place")
    return texts.select("id", "words").mapInPandas(_normalise, "id binary, words string").dropDuplicates(["id"])


def _whole_groups(parts: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of ``parts``, which are sorted by ``key``, in tables that never end inside a group of equal keys."""
    held, last = [], None
    for part in parts:
        if part.num_rows:
            keys = part[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or last != keys[-1]):
                yield pa.Table.from_batches([*held, part.slice(0, cut)])
                held = []
            elif cut:
                yield pa.Table.from_batches([part.slice(0, cut)])
            held.append(part.slice(cut))
            last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _bits(table: pa.Table) -> np.ndarray:
    """Both SimHashes of every row, side by side."""
    return np.stack([table[s].to_numpy().view(np.uint64) for s in ("s1", "s2")], axis=1)


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which the SimHashes of two lines differ, row by row."""
    return np.bitwise_count(a[..., 0] ^ b[..., 0]) + np.bitwise_count(a[..., 1] ^ b[..., 1])


def with_near_one(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which rows are near another one with the same key; ``keys`` are sorted.

    Rows further than ``MEMBERS`` apart are not compared but taken for near, so that very large groups stay cheap.
    """
    near, apart = np.zeros(len(keys), bool), 1
    left = np.flatnonzero(keys[1:] == keys[:-1])
    while len(left):
        found = left if apart > MEMBERS else left[differing(bits[left], bits[left + apart]) <= NEAR]
        near[found] = near[found + apart] = True
        if apart > MEMBERS:
            # the rows of a group behind its first ones
            near[np.isin(keys, keys[left])] = True
            break
        apart += 1
        left = left[left + apart < len(keys)]
        left = left[keys[left + apart] == keys[left]]
    return near


def _near_summaries(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(parts, "block"):
        near = with_near_one(table["block"].to_numpy(), _bits(table))
        if near.any():
            yield from table.select(["s1", "s2"]).filter(pa.array(near)).combine_chunks().to_batches()


def _by_words(a: list[str], b: list[str]) -> int:
    """Edits that replace, insert and delete whole words: at least as many as the fewest, and quickly counted."""
    if len(a) == len(b):
        return sum(max(len(x), len(y)) for x, y in zip(a, b, strict=True) if x != y)
    changed = (c for c in SequenceMatcher(None, a, b, False).get_opcodes() if c[0] != "equal")
    return sum(max(sum(map(len, a[i:j])) + j - i, sum(map(len, b[k:n])) + n - k) for _, i, j, k, n in changed)


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits lead from one text to the other.

    Works on a column of the distance table at a time, whose steps up and down are the bits of two numbers.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = len(commonprefix([a, b]))
    a, b = a[:same - 1 if same else None:-1], b[:same - 1 if same else None:-1]
    same = len(commonprefix([a, b]))
    a, b = a[same:], b[same:]
    if not a or not b or _by_words(a.split(" "), b.split(" ")) <= most:
        return True
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, edits = every, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same
        more, less = down | every & ~(level | up), up & level
        if more & last:
            edits += 1
            if edits - left > most:
                return False
        elif less & last:
            edits -= 1
        more = more << 1 | 1
        same |= down
        up, down = (less << 1 | ~(same | more)) & every, more & same & every
    return edits <= most


class _Lines:
    """Lines side by side, with what rules most pairs out before their edit distance is taken."""

    def __init__(self, table: pa.Table):
        self.bits, self.words = _bits(table), table["words"].to_pylist()
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        letters = np.frombuffer("".join(self.words).encode("utf-32-le"), np.uint32) % LETTERS
        letters = letters + np.repeat(np.arange(len(self.words)) * LETTERS, self.sizes)
        self.letters = np.bincount(letters, minlength=len(self.words) * LETTERS).reshape(-1, LETTERS)

    def possible(self, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
        """Which pairs are near and have letters that so few edits can turn into each other; an edit adds and removes one at most."""
        near = np.flatnonzero(differing(self.bits[i], self.bits[j]) <= NEAR)
        i, j = i if np.isscalar(i) else i[near], j[near]
        surplus = self.letters[j] - self.letters[i]
        edits = np.maximum(surplus.clip(0).sum(axis=1), (-surplus).clip(0).sum(axis=1))
        return near[edits <= np.maximum(self.sizes[i], self.sizes[j]) * CHANGED // 100]

    def similar(self, i: int, j: int) -> bool:
        return within_edits(self.words[i], self.words[j], int(max(self.sizes[i], self.sizes[j])) * CHANGED // 100)


def _join_group(lines: _Lines, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Links between similar lines of a large group, as few as join them; the line nearest to all others is compared first."""
    order = start + np.argsort([differing(own, lines.bits[start:end]).sum(dtype=np.int64) for own in lines.bits[start:end]], kind="stable")
    roots = np.arange(end)
    for at, i in enumerate(order.tolist()):
        other = order[at + 1:]
        other = other[roots[other] != roots[i]]
        for j in other[lines.possible(i, other)].tolist():
            if roots[i] != roots[j] and lines.similar(i, j):
                yield i, j
                roots[roots == roots[j]] = roots[i]


def _links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(parts, "cell"):
        table = table.filter(pa.array(with_near_one(table["cell"].to_numpy(), _bits(table))))
        if not table.num_rows:
            continue
        lines, cells, blocks, places = _Lines(table), table["cell"].to_numpy(), table["block"].to_pylist(), table["places"].to_pylist()
        cuts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
        sizes = np.diff(cuts)
        small, links = np.repeat(sizes <= SMALL, sizes), []
        for apart in range(1, min(SMALL, len(cells))):
            i = np.flatnonzero(small[apart:] & (cells[apart:] == cells[:-apart]))
            i = i[lines.possible(i, i + apart)]
            links += [(x, x + apart) for x in i.tolist() if min(set(places[x]).intersection(places[x + apart])) == blocks[x] and lines.similar(x, x + apart)]
        for start, size in zip(cuts[:-1][sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True):
            links += _join_group(lines, start, start + size)
        yield pa.RecordBatch.from_arrays([table["id"].take(pa.array([x[end] for x in links], pa.int64())).combine_chunks() for end in (0, 1)], ["a", "b"])


def similar_lines(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """Lines in groups of similar ones: ``id``, ``first`` and the smallest id that links reach, ``root``.

    Most lines that share a block only do so by chance. The blocks are therefore searched with the SimHashes alone,
    and only lines near another one are read and compared. Lines without links are left out.
    """
    placed = distinct.select(F.explode("blocks").alias("block"), "s1", "s2").repartition("block").sortWithinPartitions("block")
    near = materialize(placed.mapInArrow(_near_summaries, "s1 long, s2 long").distinct(), "near-summaries")
    chosen = materialize(possible(distinct, "s1", near.select("s1")).join(near, ["s1", "s2"], "left_semi"), "chosen-lines")
    texts = materialize(_line_texts(docs, chosen).join(chosen.select("id", "s1", "s2", F.col("blocks").alias("places")), "id"), "line-texts")
    shared = texts.select(F.explode("places").alias("block")).groupBy("block").agg(F.ceil(F.count("*") / MEMBERS).alias("blocks"), F.count("*").alias("n"))
    members = texts.withColumn("block", F.explode("places")).join(shared.filter("n > 1").drop("n"), "block")
    cells = in_cells(members, "block").repartition("cell").sortWithinPartitions("cell")
    found = connected(materialize(cells.mapInArrow(_links, "a binary, b binary"), "similar"))
    found = found.union(found.select(F.col("root").alias("id"), "root").distinct())
    return chosen.select("id", "first").join(found, "id")


@text_batches
def _stored_lines(docs: DataFrame) -> DataFrame:
    """Every line that counts, with its summaries and the place of the ``first`` equal one; only that one has ``blocks``."""
    equal = Window.partitionBy("id").orderBy("doc_id", "line")
    lines = docs.select("doc_id", "text").mapInArrow(_summarise, "id binary, doc_id long, line int, s1 long, s2 long, blocks array<long>")
    lines = lines.withColumns({"copy": F.row_number().over(equal), "first": F.first(F.struct("doc_id", "line")).over(equal)})
    return materialize(lines.withColumn("blocks", F.when(F.col("copy") == 1, F.col("blocks"))), "lines")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers of its lines (``lines``, from 0) that repeat an earlier line of the corpus.

    Lines of at least twelve characters count as repeats if they are equal once
    normalised, or if a chain of lines leads from one to the other in which at most 10%
    of the characters change from line to line. The first line by document
    id and position stays. Fully repeated rows keep the same lines. The result is
    stored; everything stored on the way is deleted.
    """
    place = F.struct("doc_id", "line")
    with temporary_folders(docs.sparkSession) as keep:
        lines = _stored_lines(docs)
        groups = materialize(similar_lines(lines.filter("copy = 1").select("id", "first", "s1", "s2", "blocks"), docs), "line-groups")
        changed = groups.join(groups.groupBy("root").agg(F.min("first").alias("kept")), "root").filter("first != kept").select("first.*")
        found = lines.filter(place != F.col("first")).select("doc_id", "line").union(changed)
        return keep(materialize(found.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "repeated-lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, with ``removed_lines`` counting them; null and empty texts stay as they are."""
    found = repeated_lines(docs).withColumnRenamed("doc_id", "key")
    # only documents that may have repeated lines are shuffled
    rows = marked(docs.select("doc_id", F.struct(*docs.columns).alias("row")), "doc_id", found.select("key"))
    both = rows.filter("_possible").join(found, F.col("doc_id") == F.col("key"), "left").select("row", "lines").union(
        rows.filter("not _possible").select("row", F.lit(None).cast("array<int>").alias("lines")))
    cut = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(cut)
    return both.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"),
                       F.coalesce(F.size("lines"), F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines and the number of lines removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those left without any word because of it are dropped."""
    keyed = docs.select(document_key().alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))
    cut = remove_repeated_lines(keyed).filter((F.col("removed_lines") == 0) | F.col("text").rlike(NOT_SPACE))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("removed_lines") == 0, F.col("row")["n_chars"]).otherwise(F.char_length("text"))} if "n_chars" in docs.columns else {"text": F.col("text")}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
