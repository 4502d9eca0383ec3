"""Days with readings and wet days as bitmaps, compared station against station.

A station's year is one row with a bit for each day, so all days of a year are compared at once, and only years that both
stations have. Stations are hashed into blocks and every pair of blocks is one task. It compares them tile by tile and may
hand on its pairs or only a summary of them, so its memory does not grow with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_DAYS = 365
# Bytes of a year's bits.
YEAR_BYTES = 46
# Four counts of days share the 53 exact bits of a double.
COUNT_BITS = 13
YEARS_AT_ONCE = (1 << COUNT_BITS) // (N_DAYS + 1)
# The eight bits of every byte as numbers.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
# Stations on each side of a tile.
TILE = 512


class Tile(NamedTuple):
    """Stations ``a`` against stations ``b``, both places in the ordered ``names``: a row of counts for each a, a column for each b.

    ``m`` counts days observed at both, ``n1`` and ``n2`` the wet ones among them at a and at b, ``l`` those wet at both. A
    tile of stations with themselves has each pair once; elsewhere its ``m`` is 0. ``numbers`` has what came with the stations.
    """

    names: pa.Array
    numbers: dict[str, np.ndarray]
    a: np.ndarray
    b: np.ndarray
    m: np.ndarray
    n1: np.ndarray
    n2: np.ndarray
    l: np.ndarray

    def pairs(self) -> dict[str, np.ndarray | pa.Array]:
        """Pairs with a shared day as columns, the smaller name first."""
        at = np.flatnonzero(self.m)
        row, column = np.divmod(at, self.m.shape[1])
        m, n1, n2, l = (counts.ravel().take(at).astype(np.int64) for counts in (self.m, self.n1, self.n2, self.l))
        a, b = self.a.take(row), self.b.take(column)
        turned = a > b
        return {"station_a": self.names.take(pa.array(np.where(turned, b, a))), "station_b": self.names.take(pa.array(np.where(turned, a, b))),
                "m": m, "n1": np.where(turned, n2, n1), "n2": np.where(turned, n1, n2), "l": l}

    def scored(self, least_days: int) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Rows and columns of the pairs with ``least_days`` shared days, and their scores: the log probability of the
        shared wet days if they were independent, per day."""
        at, scores = self._scored(least_days)
        return np.divmod(at, self.m.shape[1]), scores

    def _scored(self, least_days: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.m >= max(least_days, 1))
        m, n1, n2, l = (counts.ravel().take(at).astype(np.int64) for counts in (self.m, self.n1, self.n2, self.l))
        g = log_factorials(1 << int(m.max(initial=1)).bit_length()).take
        return at, (g(n1) + g(m - n1) + g(n2) + g(m - n2) - g(l) - g(n1 - l) - g(n2 - l) - g(m - n1 - n2 + l) - g(m)) / m

    def matrix(self, least_days: int) -> np.ndarray:
        """Scores in rows and columns, 0 where there is none."""
        at, scores = self._scored(least_days)
        out = np.zeros(self.m.size)
        out[at] = scores
        return out.reshape(self.m.shape)


@lru_cache(4)
def log_factorials(n: int) -> np.ndarray:
    return np.array([math.lgamma(k + 1) for k in range(n + 1)])


def day_bits(series: DataFrame, above: float = 0.0, places: Sequence[str] = (), col: str = "values") -> DataFrame:
    """``station, year, present, wet`` and the ``places`` columns: one bit for every day observed and every day above a value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(col)), N_DAYS))
            if len(batch):
                values = batch.column(col).flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, N_DAYS)
                bits = []
                for flags in (~np.isnan(values), values > above):
                    packed = np.pad(np.packbits(flags, axis=1), ((0, 0), (0, YEAR_BYTES - N_DAYS // 8 - 1)))
                    bits.append(pa.Array.from_buffers(pa.binary(YEAR_BYTES), len(batch), [None, pa.py_buffer(packed.tobytes())]).cast(pa.binary()))
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *bits], names=[*names, "present", "wet"])

    names = ["station", "year", *places]
    return series.select(*names, col).mapInArrow(run, "station string, year int, " + "".join(f"{name} double, " for name in places) + "present binary, wet binary")


def _by_year(stations: np.ndarray, row: np.ndarray, year: np.ndarray, days: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each year the places of those ``stations`` that have it, in ascending order, and their bits: present, then wet."""
    place = np.full(max(row.max(initial=0), stations.max()) + 1, -1)
    place[stations] = np.arange(len(stations))
    mine = np.flatnonzero(place[row] >= 0)
    mine = mine[np.lexsort((place[row[mine]], year[mine]))]
    years, starts = np.unique(year[mine], return_index=True)
    return {y: (place[row[rows]], days[:, rows].reshape(-1, days.shape[-1])) for y, rows in zip(years.tolist(), np.split(mine, starts[1:]))}


def _day_numbers(days: np.ndarray, wet: int) -> np.ndarray:
    """For each station and day 1 if observed, and ``wet`` more if wet."""
    present, above = np.split(days, 2)
    numbers = BITS.take(present, axis=0)
    numbers += (BITS * wet).take(above, axis=0)
    return numbers.reshape(len(present), -1)


def _span(places: np.ndarray) -> slice | None:
    """Ascending places as a slice if none is missing between them."""
    return slice(places[0], places[-1] + 1) if places[-1] - places[0] == len(places) - 1 else None


def _shared_days(left: dict, right: dict, n_a: int, n_b: int) -> np.ndarray:
    """``m, n1, n2, l`` of all pairs, a row of pairs for each. ``left`` has the numbers of its days, ``right`` their bits.

    One matrix product counts all four, each in its own ``COUNT_BITS`` of an exact whole number. They are taken apart at the
    end, and before a station has had more years than fit there.
    """
    counts, packed, had = np.zeros((4, n_a, n_b), np.int32), np.zeros((n_a, n_b)), np.zeros(n_a, int)

    def take_apart():
        whole = packed.astype(np.int64)
        for k, count in enumerate(counts):
            count += ((whole >> k * COUNT_BITS) & ((1 << COUNT_BITS) - 1)).astype(np.int32)

    for y in left.keys() & right.keys():
        (at_a, x), (at_b, z) = left[y], right[y]
        if had[at_a].max() == YEARS_AT_ONCE:
            take_apart()
            packed[:], had[:] = 0, 0
        had[at_a] += 1
        product = x @ _day_numbers(z, 1 << 2 * COUNT_BITS).T
        rows, columns = _span(at_a), _span(at_b)
        if rows and columns:
            packed[rows, columns] += product
        else:
            packed[np.ix_(at_a, at_b)] += product
    take_apart()
    return counts


def _tiles(table: pa.Table, numbers: Sequence[str]) -> Iterator[Tile]:
    table = table.sort_by("station").combine_chunks()
    columns = {name: table[name].combine_chunks() for name in ("station", "days", *numbers)}
    lists = columns["days"]
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    year, *bits = lists.flatten().flatten()
    year = year.to_numpy()
    days = np.stack([np.frombuffer(b"".join(b.to_pylist()), np.uint8).reshape(len(year), -1) for b in bits])
    # A repeated year of a station counts once.
    once = np.unique(row * 100_000 + year, return_index=True)[1]
    row, year, days = row[once], year[once], days[:, once]
    values = {name: (columns[name].flatten() if pa.types.is_list(columns[name].type) else columns[name]).to_numpy(zero_copy_only=False) for name in numbers}
    values = {name: v.reshape(len(lists), -1) if len(v) != len(lists) or pa.types.is_list(columns[name].type) else v for name, v in values.items()}
    # Stations of the same time stand together, so that most tiles without a shared year hold no others and are left out.
    first_year, last_year = np.full(len(lists), np.iinfo(np.int32).max), np.zeros(len(lists), int)
    np.minimum.at(first_year, row, year)
    np.maximum.at(last_year, row, year)
    by_time = np.lexsort((last_year, first_year))
    block, low, high = table["block"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
    sides = []
    for side in (low, high):
        stations = by_time[block[by_time] == side]
        parts = [stations[k:k + TILE] for k in range(0, len(stations), TILE)]
        sides.append([(part, _by_year(part, row, year, days)) for part in parts])
    for i, (a, left) in enumerate(sides[0]):
        left = {y: (at, _day_numbers(bits, 1 << COUNT_BITS)) for y, (at, bits) in left.items()}
        for j, (b, right) in enumerate(sides[1]):
            if low == high and j < i:
                continue
            own = low == high and i == j
            if not own and left.keys().isdisjoint(right):
                continue
            m, n1, n2, l = _shared_days(left, right, len(a), len(b))
            yield Tile(columns["station"], values, a, a if own else b, np.triu(m, 1) if own else m, n1, n2, l)


def _stations(bits: DataFrame) -> DataFrame:
    """One row per station with the ``days`` of all its years and the means of what else ``bits`` has."""
    places = [name for name in bits.columns if name not in ("station", "year", "present", "wet")]
    return bits.groupBy("station").agg(F.collect_list(F.struct("year", "present", "wet")).alias("days"), *(F.avg(name).alias(name) for name in places))


def _with_blocks(stations: DataFrame, n_blocks: int) -> DataFrame:
    """The rows of every two blocks of stations, ``low`` and ``high``."""
    block = F.pmod(F.xxhash64("station"), F.lit(n_blocks)).cast("int")
    rows = stations.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return rows.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with")


def _dealt(stations: DataFrame, n_blocks: int) -> DataFrame:
    """The same with the rows of every two blocks in one task."""
    return _with_blocks(stations, n_blocks).repartition(n_blocks * n_blocks, "low", "high")


def dealt_days(bits: DataFrame, n_blocks: int) -> DataFrame:
    """The days of all stations as every two blocks need them, kept where they are compared: made once for any number of products."""
    return _dealt(_stations(bits), n_blocks).persist(StorageLevel.MEMORY_AND_DISK)


def _summaries(dealt: DataFrame, summary: Callable[[Iterator[Tile]], Iterator[dict]], schema: str, numbers: Sequence[str] = (),
               by: Sequence[str] = ("low", "high")) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in summary(_tiles(pa.Table.from_batches(batches), numbers)):
            yield pa.RecordBatch.from_pydict(columns)

    return dealt.groupBy(*by).applyInArrow(run, schema)


def compared(bits: DataFrame, n_blocks: int, summary: Callable[[Iterator[Tile]], Iterator[dict]], schema: str, numbers: DataFrame | None = None) -> DataFrame:
    """What ``summary`` makes, as columns, of the tiles of every two blocks of stations.

    ``numbers`` has numbers or arrays of them for each ``station``; then only its stations are compared.
    """
    stations = _stations(bits)
    if numbers is not None:
        stations = stations.join(numbers.hint("merge"), "station")
    # Two blocks have a task of their own, as a few tasks with several of them would hold up the rest.
    task = (F.col("high") * (F.col("high") + 1) / 2 + F.col("low")).cast("int")
    dealt = _with_blocks(stations, n_blocks).withColumn("task", task).repartitionById(n_blocks * (n_blocks + 1) // 2, "task")
    return _summaries(dealt, summary, schema, [name for name in stations.columns if name not in ("station", "days")], ["task"])


def cooccurrence(bits: DataFrame, n_blocks: int) -> DataFrame:
    """``station_a, station_b, m, n1, n2, l`` for every pair of stations with a shared day."""
    return compared(bits, n_blocks, lambda tiles: (tile.pairs() for tile in tiles), "station_a string, station_b string, m long, n1 long, n2 long, l long")


def score_bins(bits: DataFrame, n_blocks: int, least_days: int, bins: int) -> tuple[float | None, float | None, DataFrame]:
    """Smallest and largest score, and ``bin, n``. Each pair of blocks hands on only its counts, never its pairs."""

    def span(tiles):
        for scores in (tile.scored(least_days)[1] for tile in tiles):
            if len(scores):
                yield {"low": [scores.min()], "high": [scores.max()]}

    low, high = compared(bits, n_blocks, span, "low double, high double").agg(F.min("low"), F.max("high")).first()

    def counts(tiles):
        n = np.zeros(bins, np.int64)
        for scores in (tile.scored(least_days)[1] for tile in tiles):
            n += np.bincount(np.minimum(np.floor((scores - low) / ((high - low) or 1) * bins), bins - 1).astype(int), minlength=bins)
        yield {"bin": np.flatnonzero(n).astype(np.int32), "n": n[n > 0]}

    return low, high, compared(bits, n_blocks, counts, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n"))


def score_by_distance(bits: DataFrame, n_blocks: int, least_days: int, width: int, radius: float = 6371.0) -> DataFrame:
    """``from_km, n_pairs, mean_score`` for every band of distance between two stations (``latitude``, ``longitude`` in ``bits``)."""

    def bands(tiles):
        for tile in tiles:
            (row, column), scores = tile.scored(least_days)
            lat, lon = np.radians(tile.numbers["latitude"]), np.radians(tile.numbers["longitude"])
            a, b = tile.a[row], tile.b[column]
            half = np.sin((lat[a] - lat[b]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[a] - lon[b]) / 2) ** 2
            band = np.floor(2 * radius * np.arcsin(np.sqrt(np.minimum(half, 1))) / width).astype(int)
            n = np.bincount(band)
            found = np.flatnonzero(n)
            yield {"from_km": (found * width).astype(np.int32), "n": n[found].astype(np.int64), "total": np.bincount(band, scores)[found].astype(float)}

    return compared(bits, n_blocks, bands, "from_km int, n long, total double").groupBy("from_km") \
        .agg(F.sum("n").alias("n_pairs"), (F.sum("total") / F.sum("n")).alias("mean_score"))


def score_by_group(bits: DataFrame, n_blocks: int, least_days: int, groups: DataFrame) -> DataFrame:
    """``group, mean_score`` of the pairs with both stations in one group; ``groups`` has ``station`` and a small whole number ``group``."""

    def means(tiles):
        for tile in tiles:
            (row, column), scores = tile.scored(least_days)
            group = tile.numbers["group"].astype(int)
            a = group[tile.a[row]]
            inside = a == group[tile.b[column]]
            n = np.bincount(a[inside])
            found = np.flatnonzero(n)
            yield {"group": found.astype(np.int32), "n": n[found].astype(np.int64), "total": np.bincount(a[inside], scores[inside])[found].astype(float)}

    return compared(bits, n_blocks, means, "group int, n long, total double", groups).groupBy("group").agg((F.sum("total") / F.sum("n")).alias("mean_score"))


def score_sums(days: DataFrame, least_days: int, diagonal: float) -> DataFrame:
    """``name, total, squares`` of each station's row in the matrix of scores (from :func:`dealt_days`), for stations that share a day with another."""

    def sums(tiles):
        out = None
        for tile in tiles:
            out = np.zeros((3, len(tile.names))) if out is None else out
            scores = tile.matrix(least_days)
            for k, part in enumerate((scores, scores * scores, tile.m > 0)):
                out[k, tile.a] += part.sum(1)
                out[k, tile.b] += part.sum(0)
            if tile.a is tile.b:
                out[:2, tile.a] += np.array([[diagonal], [diagonal ** 2]])
        if out is not None:
            yield {"name": tile.names, "total": out[0], "squares": out[1], "pairs": out[2]}

    rows = _summaries(days, sums, "name string, total double, squares double, pairs double")
    return rows.groupBy("name").agg(*(F.sum(c).alias(c) for c in ("total", "squares", "pairs"))).where("pairs > 0").drop("pairs")


def score_products(days: DataFrame, n_blocks: int, least_days: int, diagonal: float, vectors: DataFrame, width: int) -> DataFrame:
    """The matrix of scores times the columns ``newest`` of ``vectors``, which has ``name``. The scores are found anew and never written.

    Only the columns are sent to the ``days`` of :func:`dealt_days`, which stay where they are.
    """

    def products(tiles):
        out = None
        for tile in tiles:
            v = tile.numbers["newest"]
            out = np.zeros_like(v) if out is None else out
            scores = tile.matrix(least_days)
            out[tile.a] += scores @ v[tile.b]
            out[tile.b] += scores.T @ v[tile.a]
            if tile.a is tile.b:
                out[tile.a] += diagonal * v[tile.a]
        if out is not None:
            yield {"name": tile.names} | {f"s{i}": out[:, i].copy() for i in range(width)}

    schema = "name string" + "".join(f", s{i} double" for i in range(width))
    names = ["name", *(f"s{i}" for i in range(width))]

    def run(stations: pa.Table, columns: pa.Table) -> pa.Table:
        place = pc.index_in(stations["station"], columns["station"])
        table = stations.append_column("newest", columns["newest"].take(place)).filter(pc.is_valid(place))
        parts = [pa.table(part) for part in products(_tiles(table, ["newest"]))] if len(table) else []
        return parts[0] if parts else pa.table([pa.array([], pa.string()), *[pa.array([], pa.float64())] * width], names=names)

    sent = _dealt(vectors.withColumnRenamed("name", "station"), n_blocks).select("low", "high", "station", "newest")
    rows = days.groupBy("low", "high").cogroup(sent.groupBy("low", "high")).applyInArrow(run, schema)
    return rows.groupBy("name").agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(width))) \
        .select("name", F.array(*(f"s{i}" for i in range(width))).alias("newest"))
