"""Vector code compression: product codes learned by ball k-means.

Vectors are cut into equal parts, and each part gets the number of its nearest codebook entry.
All arithmetic is on integers, so the codes don't depend on how rows are spread over tasks.

The rows that an entry holds form a ball around it. Only entries within twice the ball's radius
can take rows from it; these are its neighbours. A row closer to its entry than half the way to
the nearest other entry lies in the stable core and keeps its code without any comparison. The
rows further out lie in rings: each is compared only with the entries that are at most twice as
far from its entry as the row is. No other entry can be nearer, or equally near.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.llm.common import join_groups, read_columns, stage
from stationcounts.session import scratch_dir

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 24


def _distances(rows: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = rows - entry
    return np.einsum("ij,ij->i", apart, apart)


def ball_assign(rows: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> tuple:
    """The nearest entry of each row (ties to the lower number) and its squared distance.

    ``codes`` are the rows' entries so far; the closer they are, the less is compared.
    """
    between = np.stack([_distances(entries, e) for e in entries])
    own = np.empty(len(rows), np.int64)
    found = codes.copy()
    for i in np.unique(codes):
        ball = np.flatnonzero(codes == i)
        members = rows[ball]
        best = own_distance = _distances(members, entries[i])
        code = np.full(len(ball), i)
        order = np.argsort(between[i], kind="stable")
        order = order[order != i]
        reach = 4 * own_distance
        neighbours = order[:np.searchsorted(between[i][order], reach.max(), "right")]
        for j in neighbours:
            ring = np.flatnonzero(between[i, j] <= reach)
            away = _distances(members[ring], entries[j])
            nearer = (away < best[ring]) | ((away == best[ring]) & (j < code[ring]))
            best = best.copy()
            best[ring[nearer]], code[ring[nearer]] = away[nearer], j
        found[ball], own[ball] = code, best
    return found, own


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled integer components as an array of rows, parts and positions; padded with zeros."""
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    scaled = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64)
    rows = scaled.reshape(len(vectors), -1)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts)))
    return rows.reshape(len(rows), parts, -1)


def learn_codes(vectors: DataFrame, parts: int = 8, entries: int = 16,
                rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The coded rows of ``vectors`` and the codebooks (part, entry, position).

    Reads vec_id, embedding and label; the codes come back as binary ``codes``, one byte for
    each part, with the squared ``error``. Vectors that are null or empty, that hold null or
    non-finite components, or that differ in length from the one with the smallest vec_id are
    left out; repeated rows are coded like others. The codebooks start as the vectors of the
    smallest vec_ids, with fewer entries if there are fewer rows. A codebook has at most 256.

    Each round reads the rows once and writes them with their new codes. Sums for the next
    codebooks are formed within the tasks, so the driver gets one row for each entry.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(
        "size(embedding) > 0").where(whole)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return (rows.select("vec_id", "label", F.lit(b"").alias("codes"),
                            F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0)))
    length = len(first[0].embedding)
    start = pa.array([r.embedding for r in first if len(r.embedding) == length])
    books = _parts(start, parts).transpose(1, 0, 2)
    rows = rows.where(F.size("embedding") == length).withColumns(
        {"codes": F.lit(bytes(parts)), "error": F.lit(0).cast("long")})
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)

    def assign(df: DataFrame, books: np.ndarray, name: str) -> DataFrame:
        """Stores the rows with new codes, and beside them the sums of each task by entry."""
        def run(batches):
            sums = np.zeros(books.shape, object)
            counts = np.zeros(books.shape[:2], np.int64)
            kinds = None
            for batch in batches:
                kinds = batch.schema
                if not batch.num_rows:
                    continue
                data = _parts(batch.column("embedding"), parts)
                old = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8)
                codes = old.reshape(-1, parts).astype(np.int64)
                error = np.zeros(len(data), np.int64)
                for p, book in enumerate(books):
                    codes[:, p], apart = ball_assign(data[:, p], book, codes[:, p])
                    error += apart
                    for e in np.unique(codes[:, p]):
                        members = data[codes[:, p] == e, p]
                        counts[p, e] += len(members)
                        sums[p, e] += members.sum(axis=0)
                packed = [bytes(r) for r in codes.astype(np.uint8)]
                same = [batch.column(n) for n in ("vec_id", "label", "embedding")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(packed, pa.binary()), pa.array(error),
                     pa.nulls(len(data), pa.int32()), pa.nulls(len(data), pa.int32()),
                     pa.nulls(len(data), pa.int64()), pa.nulls(len(data), pa.list_(pa.int64())),
                     pa.array([False] * len(data))], names)
            used = [(p, e) for p, e in zip(*np.nonzero(counts))]
            if used:
                empty = [pa.nulls(len(used), kinds.field(n).type)
                         for n in ("vec_id", "label", "embedding", "codes", "error")]
                yield pa.RecordBatch.from_arrays(
                    [*empty, pa.array([p for p, _ in used], pa.int32()),
                     pa.array([e for _, e in used], pa.int32()),
                     pa.array([counts[x] for x in used], pa.int64()),
                     pa.array([[int(v) for v in sums[x]] for x in used], pa.list_(pa.int64())),
                     pa.array([True] * len(used))], names)

        names = ["vec_id", "label", "embedding", "codes", "error", "part", "entry", "members",
                 "sums", "is_sum"]
        out = df.mapInArrow(run, f"{fields}, part int, entry int, members long, "
                                 "sums array<long>, is_sum boolean")
        path = scratch_dir(spark, name)
        out.write.option("compression", "zstd").partitionBy("is_sum").parquet(path)
        return spark.read.schema(out.schema).parquet(path)

    for n in range(rounds):
        both = assign(rows, books, f"codes-{n}")
        rows = both.where("NOT is_sum").select("vec_id", "label", "embedding", "codes", "error")
        totals = (both.where("is_sum").select("part", "entry", "members", F.posexplode("sums"))
                  .groupBy("part", "entry", "pos")
                  .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"),
                       F.sum("members").alias("members")))
        books = books.copy()
        for r in totals.collect():
            books[r.part, r.entry, r.pos] = int(r.total) // r.members
    final = assign(rows, books, "codes-final").where("NOT is_sum")
    return final.select("vec_id", "label", "codes", "error"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, and the digest of the codebooks."""
    coded, books = learn_codes(read_columns(spark, folder, "embeddings", "vec_id", "embedding",
                                            "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = coded.withColumn("key", F.coalesce(
        F.concat(F.lit("label "), F.col("label").cast("string")), F.lit("none")))
    totals = stage(coded.groupBy("key").agg(F.sum("error").alias("label_error"),
                                            F.count("*").alias("size")), "label-errors")
    return join_groups(coded, totals, "key", "size").select(
        "vec_id", F.lower(F.hex(F.col("codes"))).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
