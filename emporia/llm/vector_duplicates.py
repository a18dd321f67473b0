"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector by several random projections, one after another, and sorts all vectors by
the joined hashes. Near vectors tend to share the first ones and so to stand close together. The order
is cut into windows of bounded size, and all vectors of a window are compared exactly. Different passes
bring together different pairs, so their links are united. Passes go on until hardly any link that the
last one met was new; crowded places thereby get as many passes as they need.

Every vector carries its windows of all passes, so a task can tell by itself whether an earlier pass has
counted a link. No list of pairs is ever shuffled. Equal vectors are compared as one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.text import pinned
from emporia.llm.vectors import is_usable
from emporia.operators.keys import number_rows

WINDOW = 2048
PASSES = 8  # between two looks at what the last pass added
# A hash is one of 64 directions or its opposite, whichever the vector points to most: 7 bits.
DIRECTIONS, HASHES = 64, 9


def directions(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, also when their squares would be too large or small for a number."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sort_keys(x: np.ndarray, number: int) -> np.ndarray:
    """The joined hashes of each row in pass ``number``."""
    key = np.zeros(len(x), np.int64)
    planes = np.random.default_rng([number, x.shape[1]])
    for _ in range(HASHES):
        side = x @ planes.normal(size=(x.shape[1], DIRECTIONS))
        most = np.abs(side).argmax(axis=1)
        key = key * (2 * DIRECTIONS) + 2 * most + (side[np.arange(len(x)), most] > 0)
    return key


def placed(classes: DataFrame, passes: range) -> DataFrame:
    """``(node, pass, window)``: the window of every vector in each of ``passes``."""

    def run(frames):
        for frame in frames:
            for size, rows in frame.groupby("size"):
                x = directions(np.stack(rows["embedding"].to_numpy()))
                for number in passes:
                    yield pd.DataFrame({"node": rows["node"], "pass": number, "size": size, "key": sort_keys(x, number)})

    keys = classes.select("node", "size", "embedding").mapInPandas(run, "node long, pass int, size int, key long")
    # Equal keys are shuffled anew in each pass, so that a vector meets others each time.
    order = number_rows(keys, ["pass", "size", "key", F.xxhash64("node", "pass"), "node"], name="position", start=0)
    return order.select("node", "pass", F.floor(F.col("position") / WINDOW).cast("long").alias("window"))


def compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """What one window shows: each linked vector's links, those new among them, and the smallest vector it reaches."""
    number = int(rows["pass"].iloc[0])
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    x = directions(np.stack(rows["embedding"].to_numpy()))
    i, j = np.nonzero(np.triu(x @ x.T >= similarity, 1))
    windows = np.stack(rows["windows"].to_numpy())[:, :number]
    new = np.ones(len(i), bool)
    for earlier in windows.T:
        new &= earlier[i] != earlier[j]
    met, links = (np.bincount(i, copies[j] * x, len(node)) + np.bincount(j, copies[i] * x, len(node)) for x in (1, new))
    root, last = node.copy(), None
    while last is None or (root != last).any():
        last = root.copy()
        np.minimum.at(root, i, last[j])
        np.minimum.at(root, j, last[i])
    linked = np.union1d(i, j)
    counts = {"met": met[linked].astype(np.int64), "links": links[linked].astype(np.int64)}
    return pd.DataFrame({"node": node[linked], "pass": number, **counts, "root": root[linked]})


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, recall: float = 0.999) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors link if their cosine is at least ``similarity``. n_links counts the others linked
    directly, component_id is the smallest vec_id that links reach, the vector itself included, and kept
    marks the one vector of each component that has it. Passes end when at most ``1 - recall`` of the
    links that the last one met were new, which estimates how many are still missing.

    Vectors that are null, all zero or hold a null or non-finite number link with nothing; vectors of
    different length never link. Repeated rows link like other equal vectors. Rows without vec_id are
    left out; an empty table gives no rows.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    good = F.coalesce(is_usable(F.col("embedding")), F.lit(False))
    classes = rows.where(good).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = pinned(classes.withColumn("size", F.size("embedding")))
    places, found, first = None, None, 0
    while True:
        now = pinned(placed(classes, range(first, first + PASSES)))
        places = now if places is None else places.union(now)
        windows = places.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("pass", "window"))).alias("all"))
        windows = windows.select("node", F.col("all.window").alias("windows"))
        dealt = classes.join(windows, "node").join(now, "node")
        part = dealt.select("node", "copies", "embedding", "size", "windows", "pass", "window")
        part = part.groupBy("pass", "size", "window").applyInPandas(
            lambda window: compare(window, similarity), "node long, pass int, met long, links long, root long"
        )
        found = pinned(part) if found is None else found.union(pinned(part))
        first += PASSES
        met, new = found.where(F.col("pass") == first - 1).agg(F.sum("met"), F.sum("links")).first()
        if (new or 0) <= (1 - recall) * (met or 0):
            break
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = rows.where(good).join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
