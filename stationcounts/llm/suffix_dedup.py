"""Removal of long strings that an earlier document already holds, by suffix sorting.

Equal strings of ``width`` bytes hold the same 11-byte pieces, and so the same one with the
smallest hash. Each document is cut into stretches of strings that share this piece, and the
stretches are dealt out by it: all copies of a string meet in one bucket, and each bucket is
sorted on its own. Pieces that many documents hold rank last, so a frequent phrase draws only
the strings inside longer common passages to its bucket; of these, documents that are cut
together send one copy. Stretches whose piece stands in one document only are left out, and equal
stretches are sorted once, if at all: only those that share a longer piece with a different one.

Suffixes are sorted by a difference cover: triples at two of every three places are sorted and
named, the names are sorted in the same way, and the other places are merged in. Adjacent
suffixes that agree in ``width`` bytes are copies of one string.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.llm.common import map_slices, read_columns

PIECE = 11
#: Bytes of text that are cut at once, and bytes of the corpus for each bucket.
CUT_BYTES, BUCKET_BYTES = 3 << 20, 4 << 20
MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]
#: Bits of a piece's hash that tell pieces of one bucket apart; a mix-up only costs time.
TAG = np.uint64(0xFFFFFF)
NO_ID = -(1 << 63)
#: Documents sampled to find common pieces, the number of them that makes a piece common, and
#: the slots that pieces are told apart by. None of these changes a result.
SAMPLE, COMMON, SLOTS = 4000, 20, 1 << 22
TOP = np.uint64(1 << 63)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each place, as one number."""
    word = text.astype(np.uint64)
    for step in (1, 2, 4):
        word[:-step] |= word[step:] << np.uint64(8 * step)
        word = word[:-step]
    return word


def piece_hashes(word: np.ndarray) -> np.ndarray:
    """Hashes of the PIECE bytes at each place, from ``words_at``."""
    step = PIECE - 8
    mixed = word[:-step] * MIX[0]
    mixed += word[step:] * MIX[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[2]
    return mixed


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int32)


def smallest_pieces(text: np.ndarray, width: int, common: np.ndarray) -> np.ndarray:
    """The smallest hash of a piece in the ``width`` bytes from each place, common ones last."""
    least = piece_hashes(words_at(text))
    late = common[slots(least)]
    least &= ~TOP
    least[late] |= TOP
    span, size = width - PIECE + 1, 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:], out=least[:-step])
        size += step
    return least


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all given ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def copies_within(text: bytes, start: np.ndarray, size: np.ndarray, key: np.ndarray,
                  ids: np.ndarray) -> np.ndarray:
    """Which stretches equal one of a smaller doc_id among those given."""
    _, group, count = np.unique(key ^ size.astype(np.uint64) * MIX[1], return_inverse=True,
                                return_counts=True)
    several = np.flatnonzero(count[group] > 1)
    known: dict[bytes, int] = {}
    which = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip(
        start[several].tolist(), (start + size)[several].tolist())], np.int64)
    first = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(first, which, ids[several])
    copied = np.zeros(len(start), bool)
    copied[several] = first[which] < ids[several]
    return copied


def cut(docs: list[tuple[int, int, bytes]], width: int, buckets: int,
        common: np.ndarray) -> list[tuple[int, bytes]]:
    """Packed stretches for each bucket from (doc_id, offset, text) pieces of documents.

    Copies found among the documents themselves need no bucket: their ranges are packed under a
    number from ``buckets`` on.
    """
    text = np.frombuffer(b"".join(t for _, _, t in docs), np.uint8)
    if len(text) < width:
        return []
    sizes = np.array([len(t) for _, _, t in docs])
    doc = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
    least = smallest_pieces(text, width, common)
    doc, whole = doc[:len(least)], doc[:len(least)] == doc[width - 1:]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
                          | (whole[1:] != whole[:-1])))
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(least)))
    start, count = start[whole[start]], count[whole[start]]
    key = least[start] * MIX[0]
    ids = np.array([i for i, _, _ in docs])[doc[start]]
    offset = start - (np.cumsum(sizes) - sizes)[doc[start]] + np.array(
        [o for _, o, _ in docs])[doc[start]]
    pack = zstandard.ZstdCompressor(level=6).compress
    out = []

    copied = copies_within(text.tobytes(), start, count + width - 1, key, ids)
    if copied.any():
        at, end = start[copied], (start + count)[copied]
        new = np.concatenate(([True], at[1:] != end[:-1]))  # neighbours make one range
        last = np.append(new[1:], True)
        ranges = (ids[copied][new], offset[copied][new],
                  (offset + count)[copied][last] + width - 1)
        out.append((buckets + int(key[0]) % buckets, pack(b"".join(map(to_planes, ranges)))))
    bucket = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    order = order[~copied[order]]
    start, count, key, bucket = start[order], count[order], key[order], bucket[order]
    ids, offset = ids[order], offset[order]
    edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        body = text[places(start[a:b], count[a:b] + width - 1)]
        columns = (key[a:b] & TAG, ids[a:b], offset[a:b], count[a:b])
        out.append((int(bucket[a]), pack(b"".join(
            [np.int64(b - a).tobytes(), *map(to_planes, columns), body.tobytes()]))))
    return out


def to_planes(column: np.ndarray) -> bytes:
    """The first bytes of all 64-bit numbers, then the second ones and so on: packs better."""
    return column.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes, at: int, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, 8 * n, at).reshape(8, n).T).view(
        np.int64).ravel()


def combine(*columns: np.ndarray) -> np.ndarray:
    """One number per row that sorts as the rows do."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) + 1 > (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    return key


def suffix_order(letters: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``letters`` (1 or more each) sorted by the ``depth`` letters from them on."""
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    if depth <= 1:
        return np.argsort(letters, kind="stable")
    s = np.concatenate((letters, np.zeros(4, np.int64)))
    # The first part of the sample must end in a triple with a zero, which ends comparisons.
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    names = np.unique(combine(s[sample], s[sample + 1], s[sample + 2]), return_inverse=True)[1] + 1
    if int(names.max()) == len(sample):
        ranked = sample[np.argsort(names)]
    else:
        ranked = sample[suffix_order(names, -(-depth // 3))]
    rank = np.zeros(n + 3, np.int64)
    rank[ranked] = np.arange(1, len(ranked) + 1)
    ranked = ranked[ranked < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(combine(s[rest], rank[rest + 1]), kind="stable")]
    place = np.zeros(n, np.int64)
    place[rest], place[ranked] = np.arange(len(rest)), np.arange(len(ranked))
    for kind in (1, 2):  # the next letters up to a place that the sample ranks on both sides
        other = ranked[ranked % 3 == kind]
        both = np.concatenate((rest, other))
        key = combine(*(s[both + k] for k in range(kind)), rank[both + kind])
        mine, theirs = key[:len(rest)], key[len(rest):]
        place[rest] += np.searchsorted(theirs, mine)
        place[other] += np.searchsorted(mine, theirs, side="right")
    return np.argsort(place, kind="stable")


def partly_shared(word: np.ndarray, begin: np.ndarray, size: np.ndarray, tag: np.ndarray,
                  width: int) -> np.ndarray:
    """Which stretches may share a string with a different stretch.

    A shared string holds the piece and half of the other bytes on one side of it at least, so
    both stretches have that longer piece in common.
    """
    side = (width - PIECE) // 2
    own = np.repeat(np.arange(len(begin), dtype=np.int32), size)
    piece = piece_hashes(word)
    piece *= MIX[0]
    piece &= TAG
    at = np.flatnonzero(piece == tag[own[:len(piece)]])
    del piece
    own = own[at]
    found = np.zeros(len(begin), bool)
    for start, fits in ((at, at + PIECE + side <= (begin + size)[own]),
                        (at - side, at - side >= begin[own])):
        start, holder = start[fits], own[fits]
        key = np.zeros(len(start), np.uint64)
        for k in [*range(0, PIECE + side - 8, 8), PIECE + side - 8]:
            key = (key ^ word[start + k]) * MIX[k % 3]
            key ^= key >> np.uint64(29)
        order = np.argsort(key)
        key, holder = key[order], holder[order]
        edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))[:len(key)]
        if len(edge):
            several = (np.minimum.reduceat(holder, edge) < np.maximum.reduceat(holder, edge))
            found[holder[np.repeat(several, np.diff(np.append(edge, len(key))))]] = True
    return found


def smallest_holders(text: np.ndarray, begin: np.ndarray, count: np.ndarray, first: np.ndarray,
                     width: int) -> np.ndarray:
    """For each place, the smallest ``first`` of the stretches with the string that starts there.

    Stretch i holds ``count[i]`` strings from ``begin[i]`` on; other places are meaningless.
    """
    stretch = np.full(len(text), -1)
    stretch[places(begin, count)] = np.repeat(np.arange(len(count)), count)
    order = suffix_order(text.astype(np.int64) + 1, width)
    order = order[stretch[order] >= 0]
    word = words_at(text)
    same = np.ones(len(order) - 1, bool)
    for k in [*range(0, width - 8, 8), width - 8]:
        column = word[order + k]
        same &= column[1:] == column[:-1]
    group = np.flatnonzero(np.concatenate(([True], ~same)))
    holder = np.zeros(len(text), np.int64)
    holder[order] = np.repeat(np.minimum.reduceat(first[stretch[order]], group),
                              np.diff(np.append(group, len(order))))
    return holder


def copied_ranges(packs: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, start and end of bytes in strings that a smaller doc_id of the bucket holds."""
    tags, docs, offsets, counts, bodies = [], [], [], [], []
    for pack in packs:
        raw = zstandard.ZstdDecompressor().decompress(pack)
        n, at = int(np.frombuffer(raw, np.int64, 1)[0]), 8
        for column in (tags, docs, offsets, counts):
            column.append(from_planes(raw, at, n))
            at += 8 * n
        bodies.append((raw, np.cumsum(counts[-1] + width - 1) + at))
    tag, doc = np.concatenate(tags), np.concatenate(docs)
    order = np.argsort(tag, kind="stable")
    edge = np.flatnonzero(np.diff(tag[order], prepend=-1))
    shared = np.zeros(len(tag), bool)
    shared[order] = np.repeat(
        np.minimum.reduceat(doc[order], edge) < np.maximum.reduceat(doc[order], edge),
        np.diff(np.append(edge, len(tag))))
    none = np.zeros(0, np.int64)
    if not shared.any():
        return none, none, none
    known: dict[bytes, int] = {}
    which, at = [], 0
    for (raw, ends), count in zip(bodies, counts):
        use = np.flatnonzero(shared[at:at + len(ends)])
        at += len(ends)
        for end, size in zip(ends[use].tolist(), (count[use] + width - 1).tolist()):
            which.append(known.setdefault(raw[end - size:end], len(known)))
    which = np.array(which)
    tag, doc, offset = tag[shared], doc[shared], np.concatenate(offsets)[shared]
    size = np.fromiter(map(len, known), np.int64, len(known))
    text = np.frombuffer(b"".join(known), np.uint8)
    known.clear()
    bodies.clear()
    first = np.full(len(size), np.iinfo(np.int64).max)
    np.minimum.at(first, which, doc)
    own_tag = np.zeros(len(size), np.uint64)
    own_tag[which] = tag

    begin, count = np.cumsum(size) - size, size - width + 1
    holder = np.repeat(first, size)
    mixed = np.flatnonzero(partly_shared(words_at(text), begin, size, own_tag, width))
    if len(mixed):
        take = places(begin[mixed], size[mixed])
        holder[take] = smallest_holders(
            text[take], np.cumsum(size[mixed]) - size[mixed], count[mixed], first[mixed], width)

    many = count[which]
    hit = holder[places(begin[which], many)] < np.repeat(doc, many)
    row, place = np.repeat(np.arange(len(which)), many)[hit], places(offset, many)[hit]
    if not len(row):
        return none, none, none
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)))
    return doc[row[new]], place[new], place[np.append(new[1:], True)] + width


def unpack_ranges(packs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, start and end of the ranges that ``cut`` found itself."""
    columns = []
    for raw in map(zstandard.decompress, packs):
        n = len(raw) // 24
        columns.append([from_planes(raw, 8 * n * k, n) for k in range(3)])
    return tuple(map(np.concatenate, zip(*columns)))


def common_pieces(docs: DataFrame, rows: int, width: int) -> np.ndarray:
    """Slots of the pieces that at least COMMON of about SAMPLE documents are dealt out by."""
    def run(texts):
        found = [np.unique(slots(smallest_pieces(np.frombuffer(t, np.uint8), width, none)))
                 for t in texts if len(t) >= width]
        return [np.concatenate(found) if found else []]

    none = np.zeros(SLOTS, bool)
    sample = docs.sample(min(1.0, SAMPLE / max(rows, 1)), seed=1)
    counts = map_slices(sample.select(F.coalesce("text", F.lit("")).cast("binary")), run,
                        "slot int").groupBy("slot").count().where(F.col("count") >= COMMON)
    common = none.copy()
    common[counts.select("slot").toArrow()["slot"].to_numpy()] = True
    return common


def copied_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """doc_id, start and end (in bytes) of ranges that copy a document with a smaller doc_id.

    Ranges of one document may overlap. A missing doc_id counts as the smallest.
    """
    if width < PIECE + 8:
        raise ValueError(f"width must be at least {PIECE + 8}")
    total, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = 8 + (total or 0) // BUCKET_BYTES
    common = common_pieces(docs, rows, width)

    def run(ids, texts):
        out, held, size = [], [], 0
        for doc, text in zip(ids, texts):
            for at in range(0, max(1, len(text) - width + 1), CUT_BYTES):
                part = text[at:at + CUT_BYTES + width - 1]
                held.append((doc, at, part))
                size += len(part)
                if size >= CUT_BYTES:
                    out += cut(held, width, buckets, common)
                    held, size = [], 0
        out += cut(held, width, buckets, common)
        return tuple(zip(*out)) or ([], [])

    packs = map_slices(docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text")), run,
        "bucket long, pack binary", rows=1024)

    def sort(table: pa.Table) -> pa.Table:
        packs = table["pack"].to_pylist()
        doc, start, end = (unpack_ranges(packs) if table["bucket"][0].as_py() >= buckets
                           else copied_ranges(packs, width))
        return pa.table({"doc_id": doc, "start": start, "end": end})

    return packs.groupBy("bucket").applyInArrow(sort, "doc_id long, start long, end long")


def remove_copied_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Every document's bytes without strings of ``width`` bytes that an earlier one holds.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining
    bytes) and its digest kept_sha256. A null text is empty. Rows that repeat a doc_id do not
    copy one another, and lose what either of them copies at the same place. Other columns are
    ignored.
    """
    spans = copied_spans(docs, width).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_id", "_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Texts cross the join compressed, which takes less than half the shuffle space.
    source = map_slices(
        docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary")),
        lambda ids, texts: (ids, [zstandard.compress(t, 6) for t in texts]),
        f"doc_id {kind}, text binary")
    joined = source.join(
        spans, F.coalesce(source["doc_id"].cast("long"), F.lit(NO_ID)) == spans["_id"], "left")

    def run(ids, texts, ranges):
        rows = []
        for doc, text, found in zip(ids, map(zstandard.decompress, texts), ranges):
            kept, at, runs, end = [], 0, 0, -1
            for span in sorted((s["start"], min(s["end"], len(text))) for s in found or []):
                if span[0] > end:
                    runs += 1
                if span[1] > at:
                    kept.append(text[at:max(at, span[0])])
                    at = span[1]
                end = max(end, span[1])
            kept = b"".join([*kept, text[at:]])
            removed = len(text) - len(kept)
            rows.append((doc, len(text), removed, runs, kept, hashlib.sha256(kept).hexdigest()))
        return tuple(zip(*rows))

    return map_slices(joined.select("doc_id", "text", "spans"), run,
                      f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, "
                      "kept_sha256 string")


def documents_without_copied_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    return remove_copied_spans(
        read_columns(spark, folder, "documents", "doc_id", "text")).drop("kept")
