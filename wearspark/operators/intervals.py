"""Interval operators for sleep timelines.

A sleep log carries two interval lists: stages (``levels.data``) and short
wakes (``levels.shortData``), each entry ``{dateTime, level, seconds}``
meaning the half-open wall-clock interval [dateTime, dateTime + seconds).

Stages and wakes of one log always arrive in the same stored body, so the
containment join between them is evaluated inside the row with array
functions: no shuffle, and the work per row is bounded by the size of one
night's log, whatever the skew between wearers.

Interval structs are ``struct<start, end, level, seconds>``; ``start`` and
``end`` come first so that sorting an array orders by start, then end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearspark.functions.columns import hour_end, hour_floor, seconds_between, wall_clock


def as_intervals(entries: Column) -> Column:
    """``array<{dateTime, level, seconds}>`` -> ``array<{start, end, level, seconds}>``."""

    def one(e: Column) -> Column:
        start = wall_clock(e["dateTime"])
        secs = e["seconds"].try_cast("bigint")
        return F.struct(
            start.alias("start"),
            F.timestamp_add("SECOND", secs, start).alias("end"),
            e["level"].alias("level"),
            secs.alias("seconds"),
        )

    return F.transform(entries, one)


def contains(stage: Column, wake: Column) -> Column:
    """The wake lies wholly inside the stage (edges may touch)."""
    return (wake["start"] >= stage["start"]) & (wake["end"] <= stage["end"])


def contained_wakes(stage: Column, wakes: Column) -> Column:
    """The wakes inside ``stage``, ordered by start, then end."""
    return F.array_sort(F.filter(wakes, lambda w: contains(stage, w)))


def _piece(level: Column, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), level.alias("level"))


def cut_stage(stage: Column, wakes: Column) -> Column:
    """Pieces of one stage after cutting in the wakes it contains.

    No contained wake: the stage itself. Otherwise the gaps before, between
    and after the wakes at the stage's level (zero-length gaps dropped,
    negative ones from overlapping wakes kept) plus each wake at its own level.
    """
    inside = contained_wakes(stage, wakes)
    n = F.size(inside)

    def gap(i: Column) -> Column:
        start = F.when(i == 0, stage["start"]).otherwise(F.get(inside, i - 1)["end"])
        end = F.when(i == n, stage["end"]).otherwise(F.get(inside, i)["start"])
        return _piece(stage["level"], start, end)

    gaps = F.filter(F.transform(F.sequence(F.lit(0), n), gap), lambda p: p["start"] != p["end"])
    cut = F.concat(gaps, F.transform(inside, lambda w: _piece(w["level"], w["start"], w["end"])))
    return F.when(n == 0, F.array(_piece(stage["level"], stage["start"], stage["end"]))).otherwise(cut)


def overlay(stages: Column, wakes: Column) -> Column:
    """All pieces of a log's timeline: every stage cut by its contained wakes."""
    w = F.coalesce(wakes, F.array().cast(INTERVALS_TYPE))
    return F.flatten(F.transform(F.coalesce(stages, F.array().cast(INTERVALS_TYPE)), lambda s: cut_stage(s, w)))


INTERVALS_TYPE = "array<struct<start:timestamp_ntz,end:timestamp_ntz,level:string,seconds:bigint>>"


def two_part_shares(start: Column, end: Column) -> Column:
    """Hour-end shares of [start, end) by the two-part rule, in seconds.

    ``hs`` and ``he`` are the ends of the hours holding start and end. When
    they agree the whole length goes to ``hs``; otherwise ``hs - start`` goes
    to ``hs`` and ``end - hs`` to ``he``, skipping any hours between (so the
    last share can exceed an hour, and an interval ending exactly on the hour
    gives a zero share to the next hour).
    """
    hs, he = hour_end(start), hour_end(end)
    same = F.array(F.struct(hs.alias("recorded_time"), seconds_between(start, end).alias("seconds")))
    split = F.array(
        F.struct(hs.alias("recorded_time"), seconds_between(start, hs).alias("seconds")),
        F.struct(he.alias("recorded_time"), seconds_between(hs, end).alias("seconds")),
    )
    return F.when(hs == he, same).otherwise(split)


def exact_shares(start: Column, end: Column) -> Column:
    """Shares of [start, end) by true overlap with each hour it touches.

    Every hour [h, h+1) overlapping the interval gets the overlap length,
    labelled h+1; only positive shares are kept, and an empty or reversed
    interval gives none.
    """
    first, last = hour_floor(start), hour_floor(end)
    hours = F.when(end > start, F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))

    def share(h: Column) -> Column:
        nxt = F.timestamp_add("HOUR", F.lit(1), h)
        return F.struct(nxt.alias("recorded_time"), seconds_between(F.greatest(start, h), F.least(end, nxt)).alias("seconds"))

    return F.filter(F.transform(hours, share), lambda x: x["seconds"] > 0)
