"""Link near-duplicate embeddings through randomised binary codes.

Vectors are rotated at random.  A vector's code has the signs of its rotated
coordinates, the coordinates themselves in four bits each, and a correction
factor that makes inner products estimated from another vector's four bits
unbiased.  Only codes are compared, by counting bits; full vectors are fetched
for those with a partner whose estimate is within its confidence bound of the
threshold, and these products are recomputed exactly.  Which codes meet at all
is decided by a few sign bits per table, with as many tables as a stated chance
of missing a pair asks for.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.components import connected_components, local_roots
from gridstat.llm.store import stored

COSINE = 0.98
MISS = 1e-5             # chance that a pair right at the threshold meets in no table
BUCKET = 2048           # vectors that a bucket should hold
TILE = 4096             # vectors of a larger bucket that one task compares at a time
LEVEL_BITS = 4          # bits of each rotated coordinate in a code
CONFIDENCE = 6.0        # standard errors of the estimate


def _rotation(dimensions: int, number: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(number).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _vectors(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), "<f4") for v in column]).astype(np.float64)


def _digests(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, digest, vector) with null digests for vectors that link with nothing."""
    def digest(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            digests, data = [], []
            for v, label in zip(batch.column(1), batch.column(2)):
                v = np.array([np.nan if x is None else x for x in v.as_py() or ()], np.float32)
                good = label.is_valid and len(v) and np.isfinite(v).all() and v.any()
                v = (v + np.float32(0)).tobytes()           # -0.0 becomes 0.0
                digests.append(hashlib.blake2b(v, digest_size=16).digest() if good else None)
                data.append(v if good else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(digests, pa.binary()),
                 pa.array(data, pa.binary())], names=["vec_id", "label", "digest", "vector"])

    return vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"),
        F.col("label").cast("string")).mapInArrow(
        digest, "vec_id long, label string, digest binary, vector binary")


def _tables(largest: int, cosine: float) -> tuple[int, int]:
    """Sign bits per table and number of tables for labels of up to ``largest`` vectors."""
    bits = max(math.ceil(math.log2(max(largest, 1) / BUCKET)), 0)
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if meet == 1 else math.ceil(math.log(MISS) / math.log(1 - meet))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, padded with zeros."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8")


def encode(x: np.ndarray, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors as bytes, and their sides of ``planes`` as bits.

    A code holds the words of the signs, those of each bit of the levels, then
    the correction factor, the lowest level and the step between levels.
    """
    n = x.shape[1]
    turned = x @ _rotation(n, 0).T
    low = turned.min(1)
    step = np.maximum((turned.max(1) - low) / (2**LEVEL_BITS - 1), 1e-12)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    factor = np.abs(turned).sum(1) / math.sqrt(n)
    code = np.concatenate(
        [_words(turned > 0), *[_words(levels >> k & 1) for k in range(LEVEL_BITS)],
         np.stack([factor, low, step], 1).astype("<f8").view("<u8")], axis=1)
    return code.view(np.uint8), x @ planes.T > 0


def estimates(codes: np.ndarray, a: np.ndarray, b: np.ndarray, n: int):
    """Unbiased estimates of the products of vectors ``a`` and ``b``, with the factor and step used.

    ``codes`` are rows of 64-bit words; of a pair, the first gives its signs
    and the second its levels.
    """
    width = -(-n // 64)
    signs = codes[a, :width]
    scales = np.ascontiguousarray(codes[:, -3:]).view("<f8")
    low, step = scales[b, 1], scales[b, 2]
    level_sum, above = np.zeros(len(a)), np.zeros(len(a))
    for k in range(LEVEL_BITS):
        plane = codes[b, width * (k + 1): width * (k + 2)]
        level_sum += 2.0**k * np.bitwise_count(plane).sum(1)
        above += 2.0**k * np.bitwise_count(plane & signs).sum(1)
    positive = np.bitwise_count(signs).sum(1)
    product = 2 * (low * positive + step * above) - (low * n + step * level_sum)
    factor = scales[a, 0]
    return product / math.sqrt(n) / factor, factor, step


def _coded(distinct: DataFrame, bits: int, tables: int) -> DataFrame:
    """(id, label, size, code, sides, buckets): each vector's code and its bucket in every table."""
    def code(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ids, labels, vectors = batch.columns
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(vectors):
                by_size.setdefault(len(v.as_buffer()) // 4, []).append(i)
            for n, own in by_size.items():
                own = pa.array(own)
                x = _vectors(vectors.take(own))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                planes = np.concatenate([np.zeros((0, n)), *[
                    _rotation(n, 1 + i) for i in range(-(-bits * tables // n))]])[: bits * tables]
                codes, sides = encode(x, planes)
                buckets = sides.reshape(len(x), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(own), labels.take(own), pa.array(np.full(len(x), n)),
                     pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array([c.tobytes() for c in np.packbits(sides, axis=1)], pa.binary()),
                     pa.array(list(buckets.astype(np.int64)), pa.list_(pa.int64()))],
                    names=["id", "label", "size", "code", "sides", "buckets"])

    return distinct.select("id", "label", "vector").mapInArrow(
        code, "id long, label string, size long, code binary, sides binary, buckets array<long>")


def _buckets(sides: pa.Array, bits: int, tables: int) -> np.ndarray:
    packed = np.stack([np.frombuffer(s.as_buffer() or b"", np.uint8) for s in sides])
    flat = np.unpackbits(packed, axis=1, count=bits * tables).reshape(len(packed), tables, bits)
    return flat @ (1 << np.arange(bits, dtype=np.int64))


def _tile_sides(tiles: pa.Table) -> tuple[int, np.ndarray, np.ndarray, bool]:
    """Table number, rows of the left and of the right tile, and whether they are the same."""
    part, left, right = (tiles.column(c)[0].as_py() for c in ("part", "left", "right"))
    tile = tiles.column("tile").to_numpy()
    return part, np.flatnonzero(tile == left), np.flatnonzero(tile == right), left == right


def _undecided(tiles: pa.Table, cosine: float, bits: int, tables: int) -> pa.Table:
    """Rows of a tile pair that have a partner which their codes can't tell to be far."""
    tiles = tiles.combine_chunks()
    part, a, b, same = _tile_sides(tiles)
    n = tiles.column("size")[0].as_py()
    codes = np.stack([np.frombuffer(c.as_buffer(), "<u8") for c in tiles.column("code")])
    buckets = _buckets(tiles.column("sides"), bits, tables)[:, :part]
    signs = codes[:, : -(-n // 64)]
    # Signs differ as often as the angle says; a first bound on that count is cheap.
    share = math.acos(cosine) / math.pi
    most = n * share + CONFIDENCE * math.sqrt(n * share * (1 - share)) + 1
    wanted = np.zeros(len(codes), bool)
    for at in range(0, len(a), 256):
        own = a[at: at + 256]
        differ = np.zeros((len(own), len(b)), np.uint16)
        for w in range(signs.shape[1]):
            differ += np.bitwise_count(signs[own, None, w] ^ signs[None, b, w])
        i, j = np.nonzero(differ <= most)
        i, j = own[i], b[j]
        if same:
            i, j = i[i < j], j[i < j]
        estimate, factor, step = estimates(codes, i, j, n)
        error = np.sqrt((1 - cosine**2) * np.maximum(1 - factor**2, 0) / max(n - 1, 1)
                        + step**2 / 4) / factor
        near = estimate >= cosine - CONFIDENCE * error - 1e-9
        i, j = i[near], j[near]
        apart = (buckets[i] != buckets[j]).all(1)          # pairs that no earlier table shows
        wanted[i[apart]] = wanted[j[apart]] = True
    return tiles.select(["label", "size", "part", "bucket", "left", "right", "tile", "id", "sides"]
                        ).filter(pa.array(wanted))


def _links(tiles: pa.Table, cosine: float, bits: int, tables: int) -> pa.Table:
    """Exact links of a tile pair that no earlier table shows, from full vectors."""
    tiles = tiles.combine_chunks()
    part, a, b, same = _tile_sides(tiles)
    ids, copies = tiles.column("id").to_numpy(), tiles.column("copies").to_numpy()
    x = _vectors(tiles.column("vector").combine_chunks())
    norm = np.linalg.norm(x, axis=1)
    buckets = _buckets(tiles.column("sides"), bits, tables)[:, :part]
    total = np.zeros(len(ids), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(a), 256):
        own = a[at: at + 256]
        # A fast product with a margin, then the stated one for what may reach the threshold.
        i, j = np.nonzero(x[own] @ x[b].T >= (cosine - 1e-9) * norm[own, None] * norm[b])
        p, q = own[i], b[j]
        if same:
            p, q = p[p < q], q[p < q]
        near = (buckets[p] != buckets[q]).all(1)
        p, q = p[near], q[near]
        near = np.einsum("ij,ij->i", x[p], x[q]) / (norm[p] * norm[q]) >= cosine
        p, q = p[near], q[near]
        np.add.at(total, p, copies[q])
        np.add.at(total, q, copies[p])
        pairs.append(np.stack([p, q]))
    # Nodes in order of their ids, so that the smallest one names each part.
    order = np.argsort(ids)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    p, q = rank[np.concatenate(pairs, 1)]
    root = ids[order][local_roots(p, q, len(ids))][rank]
    own = total > 0
    return pa.table({"id": ids[own], "links": total[own], "root": root[own]})


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Near-duplicate links of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and not null and their cosine,
    in double precision, reaches ``cosine``.  Returns vec_id, n_links (other
    vectors linked), component_id (smallest vec_id reachable by links, itself
    included) and kept (vec_id = component_id), one row per input row.  Null,
    zero and non-finite vectors, and those with such components, link with
    nothing; vectors of different lengths never link; a null vec_id is its
    own, null component and is kept.  Equal vectors are compared once.  Ids are
    taken to be unique; other columns are ignored; an empty table gives no rows.
    """
    rows = stored(_digests(vectors), "vector_digests")
    usable = rows.filter("digest is not null and vec_id is not null")
    distinct = stored(usable.groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.any_value("vector").alias("vector")), "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    bits, tables = _tables(largest or 0, cosine)
    keyed = stored(_coded(distinct, bits, tables), "vector_codes").select(
        "id", "label", "size", "code", "sides", F.posexplode("buckets").alias("part", "bucket"))
    # Large buckets are cut into tiles; each pair of tiles is one group.
    bucket = ["label", "size", "part", "bucket"]
    sizes = keyed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tiled = keyed.join(sizes, bucket).withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).withColumns(
        {"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}).drop(
        "other", "tiles")
    pair = [*bucket, "left", "right"]
    undecided = stored(tiled.groupBy(*pair).applyInArrow(
        lambda t: _undecided(t, cosine, bits, tables),
        "label string, size long, part int, bucket long, left long, right long, tile long, "
        "id long, sides binary"), "undecided_vectors")
    found = stored(undecided.join(distinct.select("id", "vector", "copies"), "id").groupBy(
        *pair).applyInArrow(lambda t: _links(t, cosine, bits, tables),
                            "id long, links long, root long"), "vector_links")
    components = connected_components(found.select("id", "root")).select(
        F.col("node").alias("id"), "component")
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id", "left")
    classes = distinct.select("label", "digest", "id", "copies").join(linked, "id", "left")
    return rows.select("vec_id", "label", F.when(F.col("vec_id").isNotNull(), F.col("digest"))
                       .alias("digest")).join(classes, ["label", "digest"], "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
