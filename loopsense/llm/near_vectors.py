"""Near-duplicate embeddings: links between vectors of one label with a high cosine.

1. Equal vectors of a label become one, with their number.
2. Vectors go to the cells of their nearest pivots, ``CELL_OVERLAP`` each; the
   nearest is their home.  Pivots are a sample, about one for ``CELL`` vectors
   and ``MAX_PIVOTS`` at most, but every vector is indexed.
3. Each cell's task builds the graph of :mod:`loopsense.llm.vector_graph`,
   searches it for the vectors at home there, and confirms what it finds in
   double precision.  It returns counts and one link for each vector to its
   group's smallest id in the cell, never the pairs.  A link counts for both
   ends: for the found vector too where its own home does not hold the other one.
4. A cell with more than ``MAX_TASK`` vectors is cut into blocks, and every
   two blocks meet in a task of their own, so memory stays bounded.
5. Links across cells are joined to components, and recall is measured on up
   to ``AUDITED`` vectors by comparing them with all others.

Vectors that are null, zero, or hold null or non-finite components, and those
without a label or an id, link with nothing.  Vectors of different lengths are
never compared.  Rows that repeat an id each get a row and link by their own
vector.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm import vector_graph
from loopsense.llm.work import WorkFolder
from loopsense.operators.components import connected_components
from loopsense.session import checked_broadcast

MIN_COSINE = 0.93
CELL = 250
CELL_OVERLAP = 3
MAX_PIVOTS = 1 << 16
# Of pivots nearer than this only one stays, so a group of near copies has one home.
PIVOT_COSINE = 0.8
MAX_TASK = 12_000
AUDITED = 200
# A vector's cells, its home first.
_CELLS = [f"cell_{k}" for k in range(CELL_OVERLAP)]


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """All vectors as little-endian doubles of length 1; ``unit`` is null where a vector links with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column("embedding").to_pylist():
                x = np.array(value or [], dtype=np.float64)
                length = np.linalg.norm(x)
                units.append((x / length).astype("<f8").tobytes() if np.isfinite(length) and length > 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])

    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    chosen = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    units = chosen.mapInArrow(run, "vec_id long, label string, unit binary")
    # Only vectors of one label and length are ever compared.
    return units.select("vec_id", F.concat_ws(":", F.length("unit"), "label").alias("label"), "unit", F.xxhash64("unit").alias("h1"), F.xxhash64(F.lit(1), "unit").alias("h2"))


def _as_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)


def _spaced(pivots: np.ndarray) -> np.ndarray:
    """The pivots without those close to one before them."""
    kept = np.empty_like(pivots)
    n = 0
    for pivot in pivots:
        if not n or (kept[:n] @ pivot).max() < PIVOT_COSINE:
            kept[n] = pivot
            n += 1
    return kept[:n]


def _cells(classes: DataFrame) -> DataFrame:
    """Each vector once for each of its cells."""
    sizes = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("low"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    cell = max(CELL, -(-2 * total // MAX_PIVOTS))
    drawn = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.col("n")) * cell < F.col("n")
    pivots = classes.join(checked_broadcast(sizes), "label").where(drawn | (F.col("vec_id") == F.col("low"))).select("label", "unit").collect()  # MAX_PIVOTS, give or take
    by_label: dict[str, list[np.ndarray]] = {}
    for row in sorted(pivots):
        by_label.setdefault(row["label"], []).append(np.frombuffer(row["unit"], dtype="<f8"))
    shared = classes.sparkSession.sparkContext.broadcast({label: _spaced(np.stack(rows)) for label, rows in by_label.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for label in dict.fromkeys(labels):
                part = batch.take(pa.array(np.flatnonzero(labels == label)))
                nearest = np.argsort(-(_as_rows(part.column("unit")) @ shared.value[label].T), axis=1, kind="stable")[:, :CELL_OVERLAP]
                own = np.full((len(nearest), CELL_OVERLAP), -1, dtype=np.int64)
                own[:, : nearest.shape[1]] = nearest
                for k in range(nearest.shape[1]):
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(nearest[:, k], pa.int64()), *map(pa.array, own.T)], [*part.schema.names, "cell", *_CELLS])

    return classes.select("label", "vec_id", "copies", "unit").mapInArrow(run, "label string, vec_id long, copies long, unit binary, cell long" + "".join(f", {c} long" for c in _CELLS))


def _in_blocks(cells: DataFrame) -> DataFrame:
    """Large cells cut into blocks, each row once for every two blocks that it has to meet in."""
    sizes = cells.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / (MAX_TASK // 2)).cast("int").alias("blocks"))
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = cells.join(sizes, ["label", "cell"]).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("*", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block")).drop("other", "blocks")


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over pairs (a, b), starting from known roots."""
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _links_of_task(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["vec_id", "block"], kind="stable").reset_index(drop=True)
    exact = np.frombuffer(b"".join(rows["unit"]), dtype="<f8").reshape(len(rows), -1)
    copies, block = rows["copies"].to_numpy(), rows["block"].to_numpy()
    apart = rows["low_block"].iat[0] != rows["high_block"].iat[0]
    graph = vector_graph.build(exact.astype(np.float32))
    cells = rows[_CELLS].to_numpy()
    links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for query, found in vector_graph.within_range(graph, np.flatnonzero(cells[:, 0] == rows["cell"].to_numpy()), MIN_COSINE):
        sure = np.zeros(len(query), dtype=bool)
        for k in range(0, len(query), 1 << 16):
            part = slice(k, k + (1 << 16))
            sure[part] = np.einsum("ij,ij->i", exact[query[part]], exact[found[part]]) >= MIN_COSINE
        if apart:  # pairs inside one block are counted where the block meets itself
            sure &= block[query] != block[found]
        query, found = query[sure], found[sure]
        links += np.bincount(query, weights=copies[found], minlength=len(rows)).astype(np.int64)
        unseen = (cells[query] != cells[found, :1]).all(axis=1)
        links += np.bincount(found[unseen], weights=copies[query[unseen]], minlength=len(rows)).astype(np.int64)
        root = _roots(len(rows), query, found, root)
    return pd.DataFrame({"vec_id": rows["vec_id"], "links": links, "root": rows["vec_id"].to_numpy()[root]})


def _audit(classes: DataFrame, linked: DataFrame) -> float:
    """Share of the links of up to ``AUDITED`` vectors, known from comparing them with all others, that were found."""
    sample = classes.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(AUDITED).select("label", "vec_id", "unit").collect()
    by_label: dict[str, tuple[list[int], np.ndarray]] = {}
    for label in {r["label"] for r in sample}:
        own = [r for r in sample if r["label"] == label]
        by_label[label] = [r["vec_id"] for r in own], np.stack([np.frombuffer(r["unit"], dtype="<f8") for r in own])
    shared = classes.sparkSession.sparkContext.broadcast(by_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true: dict[int, int] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for label in set(labels) & set(shared.value):
                part = batch.take(pa.array(np.flatnonzero(labels == label)))
                ids, vectors = shared.value[label]
                near = vectors @ _as_rows(part.column("unit")).T >= MIN_COSINE
                for vec_id, n in zip(ids, near @ part.column("copies").to_numpy(), strict=True):
                    true[vec_id] = true.get(vec_id, 0) + int(n)
        yield pa.RecordBatch.from_arrays([pa.array(list(true), pa.int64()), pa.array(list(true.values()), pa.int64())], ["vec_id", "true"])

    true = classes.select("label", "copies", "unit").mapInArrow(run, "vec_id long, true long").groupBy("vec_id").agg(F.sum("true").alias("true"))
    # The vector's own copies are in the first count and not in the second.
    both = true.join(linked, "vec_id").join(classes.select("vec_id", "copies"), "vec_id").agg(F.sum(F.col("true") - F.col("copies")).alias("true"), F.sum("links").alias("found")).first()
    return min(1.0, both["found"] / both["true"]) if both["true"] else 1.0


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` (the same on all rows).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.
    """
    work = WorkFolder(vectors.sparkSession, "near-vectors")
    every = work.store(_unit_vectors(vectors), "units")
    units = every.where("unit is not null")
    same = ["label", "h1", "h2"]
    classes = units.groupBy(*same, "unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    classes = work.store(classes, "classes")
    cells = work.store(_cells(classes), "cells")
    found = _in_blocks(cells).groupBy("label", "cell", "low_block", "high_block").applyInPandas(_links_of_task, "vec_id long, links long, root long")
    found = work.store(found, "found")
    linked = work.store(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "linked")
    recall = _audit(classes, linked)
    groups = connected_components(found.where("vec_id != root").select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    lead = classes.join(linked, "vec_id").join(groups, F.col("vec_id") == F.col("id"), "left")
    lead = lead.select(*same, (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    usable = units.select("vec_id", *same).join(lead, same).drop(*same)
    rest = every.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.unionByName(rest).select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"), F.lit(recall).alias("audited_recall"))
