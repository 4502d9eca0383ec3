"""Exact all-pairs statistics without emitting pairs per time step.

Entities (stations, tickers) are hashed into blocks. Every row is sent to
the block pairs its block takes part in, and each block pair is one task
that turns its rows into dense entity x time matrices and multiplies them.
The output holds one row per entity pair (the requested result), never one
row per pair and time step, and no task ever holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def choose_blocks(df: DataFrame, entity: str, block_size: int) -> int:
    """Number of hash blocks so that a block holds about ``block_size`` entities."""
    n = df.select(entity).distinct().count()
    return max(1, math.ceil(n / block_size))


def _with_block_pairs(df: DataFrame, entity: str, n_blocks: int) -> DataFrame:
    b = F.pmod(F.xxhash64(F.col(entity)), F.lit(n_blocks)).cast("int")
    x = df.withColumn("_blk", b).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return (x.withColumn("_lo", F.least("_blk", "_other")).withColumn("_hi", F.greatest("_blk", "_other"))
            .drop("_other"))


def blocked_gram(long_df: DataFrame, entity: str, t: str, features: Sequence[str],
                 products: Sequence[tuple[str, str, str]], block_size: int = 256,
                 n_blocks: int | None = None, dtype: str = "float64") -> DataFrame:
    """Sums over shared time steps of feature products for every entity pair a <= b.

    ``long_df`` has one row per (entity, t) with numeric ``features`` (0 where
    absent). ``products`` lists (name, left_feature, right_feature); the
    result has entity_a, entity_b (entity_a <= entity_b, a = b included) and
    one column per product: sum_t left_a(t) * right_b(t).
    """
    nb = n_blocks or choose_blocks(long_df, entity, block_size)
    x = _with_block_pairs(long_df.select(entity, t, *features), entity, nb)
    feats = list(features)
    names = [p[0] for p in products]
    np_dtype = np.float32 if dtype == "float32" else np.float64

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        times, tix = np.unique(pdf[t].to_numpy(), return_inverse=True)
        side = {}
        for blk in {lo, hi}:
            sel = (pdf["_blk"] == blk).to_numpy()
            ents, eix = np.unique(pdf[entity].to_numpy()[sel].astype(str), return_inverse=True)
            mats = {}
            for f in feats:
                m = np.zeros((len(ents), len(times)), dtype=np_dtype)
                m[eix, tix[sel]] = pdf[f].to_numpy()[sel]
                mats[f] = m
            side[blk] = (ents, mats)
        ea, ma = side[lo]
        eb, mb = side[hi]
        res = {n: ma[lf] @ mb[rf].T for n, lf, rf in products}
        ia, ib = np.meshgrid(np.arange(len(ea)), np.arange(len(eb)), indexing="ij")
        ia, ib = ia.ravel(), ib.ravel()
        a_names, b_names = ea[ia], eb[ib]
        if lo == hi:
            keep = a_names <= b_names
            out = {"entity_a": a_names[keep], "entity_b": b_names[keep]}
            for n in names:
                out[n] = res[n].ravel()[keep]
            return pd.DataFrame(out)
        # Off-diagonal block pair: orient every pair so that entity_a < entity_b.
        swap = a_names > b_names
        out = {"entity_a": np.where(swap, b_names, a_names), "entity_b": np.where(swap, a_names, b_names)}
        by_name = {n: (lf, rf) for n, lf, rf in products}
        for n in names:
            lf, rf = by_name[n]
            direct = res[n].ravel()
            mirror_name = next((m for m, (l2, r2) in by_name.items() if l2 == rf and r2 == lf), None)
            if mirror_name is None:
                mirrored = (mb[lf] @ ma[rf].T).T.ravel()
            else:
                mirrored = res[mirror_name].ravel()
            out[n] = np.where(swap, mirrored, direct)
        return pd.DataFrame(out)

    schema = "entity_a string, entity_b string, " + ", ".join(f"{n} double" for n in names)
    return x.groupBy("_lo", "_hi").applyInPandas(solve, schema)
