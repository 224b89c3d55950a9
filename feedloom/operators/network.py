"""The stop network a schedule implies: hops, links, patterns, journeys and graph walks.

Calls of a trip are ordered by (stop_sequence, stop_id, arrival_time with NULL
last). Hops join consecutive calls. The graph jobs (station chains, connected
components, reachability) iterate joins over edge tables; every round's state
is checkpointed to shared storage, so lineage stays short and a lost executor
only repeats one round. Rounds are counted on the driver, rows never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import cut_lineage

CALL_COLUMNS = (
    "trip_id",
    "arrival_time",
    "departure_time",
    "stop_id",
    "stop_sequence",
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
    "shape_dist_traveled",
    "timepoint",
)


def call_order() -> list[Column]:
    """Order of a trip's calls; later keys only make ties deterministic."""
    return [
        F.col("stop_sequence").asc(),
        F.col("stop_id").asc_nulls_first(),
        F.col("arrival_time").asc_nulls_last(),
        F.col("departure_time").asc_nulls_last(),
        F.col("stop_headsign").asc_nulls_first(),
        F.col("pickup_type").asc_nulls_first(),
        F.col("drop_off_type").asc_nulls_first(),
        F.col("shape_dist_traveled").asc_nulls_first(),
        F.col("timepoint").asc_nulls_first(),
    ]


#: Consecutive stop_sequence values, or places in a trip, that one task handles together. A timetable's
#: trips lie within one such stretch; a longer trip is put together from the figures of its stretches.
STRETCH = 10_000


#: Calls that one task puts in order, on average: few enough to be sorted in memory.
CALLS_TOGETHER = 1 << 17


def ordering_tasks(stop_times_typed: DataFrame) -> int:
    """In how many tasks calls are ordered: as many as any shuffle has, and more for a timetable too large for those."""
    return max(int(stop_times_typed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stop_times_typed.count() // CALLS_TOGETHER))


#: Groups that trips fall into by a hash of their id, so that all tasks can be told of those with long trips.
TRIP_GROUPS = 1 << 20


def _trip_group() -> Column:
    return F.xxhash64("trip_id").bitwiseAND(F.lit(TRIP_GROUPS - 1))


def long_trips(stop_times_typed: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``trip_id`` of the trips whose calls lie in several stretches, found from two columns."""
    number = F.floor(F.col("stop_sequence") / stretch)
    return stop_times_typed.groupBy("trip_id").agg(F.min(number).alias("_from"), F.max(number).alias("_to")).where("_from < _to").select("trip_id")


def _of_long_trips(calls: DataFrame, long: DataFrame) -> DataFrame:
    """All ``calls`` of ``long`` trips and perhaps of a few others, found without a shuffle of ``calls``."""
    groups = long.select(_trip_group().alias("_group")).distinct()
    return calls.join(F.broadcast(groups), _trip_group() == F.col("_group"), "left_semi")


def calls_of_long_trips(stop_times_typed: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """All calls of the trips that lie in several stretches, and perhaps of a few others."""
    return _of_long_trips(stop_times_typed, long_trips(stop_times_typed, stretch))


def ordered_calls(stop_times_typed: DataFrame, stretch: int = STRETCH, tasks: int | None = None) -> DataFrame:
    """Calls with their 0-based ``position`` in the trip and what the calls next to them hold.

    Trips are cut into stretches of consecutive stop_sequence values, which lead
    the order of calls. Each stretch is ordered by itself, so no task holds more
    of a trip, however long it is. Positions then start after the earlier
    stretches, and calls at a stretch's ends look into the next one; only trips
    of several stretches have rows in the join that does so. ``tasks`` is
    :func:`ordering_tasks` of the timetable, if already known.
    """
    return stretched_calls(stop_times_typed, stretch, tasks).drop("_stretch")


def stretched_calls(stop_times_typed: DataFrame, stretch: int = STRETCH, tasks: int | None = None, long: DataFrame | None = None) -> DataFrame:
    """:func:`ordered_calls` with the number of each call's ``_stretch``, by which the rows are dealt out.

    ``long`` is :func:`calls_of_long_trips`, if already known.
    """
    tasks = tasks or ordering_tasks(stop_times_typed)
    own = Window.partitionBy("trip_id", "_stretch").orderBy(*call_order())
    call = F.struct(*[c for c in CALL_COLUMNS if c != "trip_id"])

    def ranked(calls: DataFrame) -> DataFrame:
        numbered = calls.select(
            *[c for c in CALL_COLUMNS if c != "shape_dist_traveled"],
            # Adding zero makes -0.0 and 0.0 one value.
            (F.col("shape_dist_traveled") + F.lit(0.0)).alias("shape_dist_traveled"),
            F.floor(F.col("stop_sequence") / stretch).alias("_stretch"),
        ).where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
        # Dealt out and sorted once: equal calls then stand next to each other, so no task has to remember those it has seen.
        dealt = numbered.repartition(tasks, "trip_id", "_stretch")
        return dealt.withColumn("_again", F.lag(call).over(own).eqNullSafe(call)).where("NOT _again").select(
            "trip_id",
            "_stretch",
            (F.row_number().over(own) - 1).alias("_place"),
            "stop_id",
            "arrival_time",
            "departure_time",
            "shape_dist_traveled",
            F.lag("departure_time").over(own).alias("previous_departure"),
            F.lag("shape_dist_traveled").over(own).alias("previous_distance"),
            F.lead("stop_id").over(own).alias("next_stop"),
            F.lead("arrival_time").over(own).alias("next_arrival"),
            F.lead(F.lit(True)).over(own).alias("has_next"),
        )

    in_order = Window.partitionBy("trip_id").orderBy("_stretch")
    ends = (
        ranked(calls_of_long_trips(stop_times_typed, stretch) if long is None else long)
        .groupBy("trip_id", "_stretch")
        .agg(
            F.count(F.lit(1)).alias("_calls"),
            F.max(F.when(F.col("_place") == 0, F.struct("stop_id", "arrival_time"))).alias("_first"),
            F.max(F.when(F.col("has_next").isNull(), F.struct("departure_time", "shape_dist_traveled"))).alias("_last"),
        )
        .select(
            "trip_id",
            "_stretch",
            F.coalesce(F.sum("_calls").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lag("_last").over(in_order).alias("_previous"),
            F.lead("_first").over(in_order).alias("_next"),
        )
    )
    joined = ranked(stop_times_typed).join(ends, ["trip_id", "_stretch"], "left")
    starts, stops = F.col("_place") == 0, F.col("has_next").isNull()
    return joined.select(
        "trip_id",
        (F.coalesce("_before", F.lit(0)) + F.col("_place")).cast("int").alias("position"),
        "stop_id",
        "arrival_time",
        "departure_time",
        "shape_dist_traveled",
        F.when(starts, F.col("_previous.departure_time")).otherwise(F.col("previous_departure")).alias("previous_departure"),
        F.when(starts, F.col("_previous.shape_dist_traveled")).otherwise(F.col("previous_distance")).alias("previous_distance"),
        F.when(stops, F.col("_next.stop_id")).otherwise(F.col("next_stop")).alias("next_stop"),
        F.when(stops, F.col("_next.arrival_time")).otherwise(F.col("next_arrival")).alias("next_arrival"),
        F.when(stops & F.col("_next").isNull(), F.lit(None)).otherwise(F.lit(True)).alias("has_next"),
        "_stretch",
    )


def with_neighbours(
    calls: DataFrame, last: dict[str, Column] | None = None, following: dict[str, Column] | None = None, least: dict[str, Column] | None = None, stretch: int = STRETCH, long: DataFrame | None = None
) -> DataFrame:
    """Add, for each call, what the calls before or after it in its trip hold.

    ``last`` gives the value of the nearest earlier call that has one,
    ``following`` that of the nearest later call, ``least`` the least value of
    all earlier calls. ``calls`` needs ``trip_id`` and ``position``. As in
    :func:`ordered_calls`, a task handles one stretch of a trip, and long trips
    take the rest from one row for each of their stretches. Calls that have a
    ``_stretch`` already stay where they are; ``long`` then holds those of the
    long trips once more, so that the others need not be ordered again for them.
    """
    last, following, least = last or {}, following or {}, least or {}
    columns = [c for c in calls.columns if c != "_stretch"]
    number = F.floor(F.col("position") / stretch).alias("_stretch") if long is None else F.col("_stretch")

    def with_own(rows: DataFrame) -> DataFrame:
        return rows.select(*columns, number, *[v.alias(f"_own_{k}") for k, v in {**last, **following, **least}.items()])

    held = with_own(calls)
    stretches, in_trip = Window.partitionBy("trip_id", "_stretch"), Window.partitionBy("trip_id")
    earlier = (Window.unboundedPreceding, -1)

    def near(window: Window, order: str) -> dict[str, Column]:
        ahead, behind = (window.orderBy(F.col(order)).rowsBetween(*earlier), window.orderBy(F.col(order).desc()).rowsBetween(*earlier))
        return (
            {k: F.last(f"_own_{k}", ignorenulls=True).over(ahead) for k in last}
            | {k: F.last(f"_own_{k}", ignorenulls=True).over(behind) for k in following}
            | {k: F.min(f"_own_{k}").over(ahead) for k in least}
        )

    within = held.select("*", *[v.alias(f"_near_{k}") for k, v in near(stretches, "position").items()])
    far = _of_long_trips(held, held.where(F.col("_stretch") > 0).select("trip_id").distinct()) if long is None else with_own(long)

    def at(name: str) -> Column:
        return F.when(F.col(f"_own_{name}").isNotNull(), F.col("position"))

    wholes = far.groupBy("trip_id", "_stretch").agg(
        F.count(F.lit(1)).alias("_calls"),
        *[F.max_by(f"_own_{k}", at(k)).alias(f"_own_{k}") for k in last],
        *[F.min_by(f"_own_{k}", at(k)).alias(f"_own_{k}") for k in following],
        *[F.min(f"_own_{k}").alias(f"_own_{k}") for k in least],
    )
    beyond = wholes.select("trip_id", "_stretch", *[v.alias(f"_far_{k}") for k, v in near(in_trip, "_stretch").items()])
    return within.join(beyond, ["trip_id", "_stretch"], "left").select(
        *columns,
        *[F.coalesce(f"_near_{k}", f"_far_{k}").alias(k) for k in (*last, *following)],
        *[F.least(f"_near_{k}", f"_far_{k}").alias(k) for k in least],
    )


def fill_times(stop_times_typed: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every call with its times in seconds, estimated where the timetable leaves both out.

    A call with one time has it for both. One without any lies between the
    nearest earlier call with a time and the nearest later one: by the distance
    travelled, if all calls from one to the other state it and it only grows,
    else by the number of calls. Times stay NULL before the first timed call,
    after the last, and where the later call arrives before the earlier one
    departs. ``interpolated`` marks estimates.
    """
    tasks, of_long = ordering_tasks(stop_times_typed), calls_of_long_trips(stop_times_typed, stretch)
    calls, long = (
        stretched_calls(rows, stretch, tasks, of_long).select("trip_id", "_stretch", "position", "stop_id", "arrival_time", "departure_time", "shape_dist_traveled", "previous_distance")
        for rows in (stop_times_typed, of_long)
    )
    arrival, departure = F.coalesce("arrival_time", "departure_time"), F.coalesce("departure_time", "arrival_time")
    timed = F.when(arrival.isNotNull(), F.struct("position", arrival.alias("arrival"), departure.alias("departure"), F.col("shape_dist_traveled").alias("distance")))
    grows = F.coalesce(F.col("shape_dist_traveled") >= F.col("previous_distance"), F.lit(False))
    broken = F.when(~grows, F.col("position"))
    near = with_neighbours(calls, {"_a": timed, "_broke": broken}, {"_b": timed, "_breaks": broken}, long=long)
    a, b = F.col("_a"), F.col("_b")
    measured = grows & ~(F.coalesce("_broke", F.lit(-1)) > a["position"]) & ~(F.coalesce(F.col("_breaks") <= b["position"], F.lit(False))) & (b["distance"] > a["distance"])
    share = F.when(measured, (F.col("shape_dist_traveled") - a["distance"]) / (b["distance"] - a["distance"])).otherwise(
        (F.col("position") - a["position"]) / (b["position"] - a["position"])
    )
    estimate = F.when(b["arrival"] >= a["departure"], a["departure"] + share * (b["arrival"] - a["departure"]))
    untimed = arrival.isNull()
    return near.select(
        "trip_id",
        "position",
        "stop_id",
        F.when(untimed, estimate).otherwise(arrival).cast("double").alias("arrival"),
        F.when(untimed, estimate).otherwise(departure).cast("double").alias("departure"),
        (untimed & estimate.isNotNull()).alias("interpolated"),
    )


def earliest_arrivals(stop_times_typed: DataFrame, running: DataFrame, origin: str, start: int, stretch: int = STRETCH) -> DataFrame:
    """The earliest time at which each stop can be reached from ``origin``, leaving at ``start`` or later.

    ``running`` holds the ``trip_id`` of the trips that may be taken. They may be
    boarded at any call that departs no earlier than one gets there, and left at
    any later call that arrives no earlier than that departure. Changing takes no
    time. Each round rides on from the stops that the round before reached
    earlier than known, so there are as many rounds as an earliest journey has
    trips, and two more. Results of a round go to the shared checkpoint folder.
    """
    taken = stop_times_typed.join(running.select("trip_id").distinct(), "trip_id", "left_semi")
    calls = cut_lineage(ordered_calls(taken, stretch).where(F.col("stop_id").isNotNull()).select("trip_id", "position", "stop_id", "arrival_time", "departure_time"))
    spark, ridden = stop_times_typed.sparkSession, 0
    reached = cut_lineage(spark.createDataFrame([(origin, start, 0)], "stop_id string, arrival int, round int"))
    while True:
        latest = reached.where(F.col("round") == ridden).select("stop_id", F.col("arrival").alias("_from"))
        boarding = F.col("departure_time") >= F.col("_from")
        boarded = calls.join(latest, "stop_id").where(boarding).groupBy("trip_id").agg(F.min("position").alias("_first"))
        rest = calls.join(boarded, "trip_id").where(F.col("position") >= F.col("_first")).drop("_first").join(latest, "stop_id", "left")
        rides = with_neighbours(rest, least={"_boarded": F.when(boarding, F.col("departure_time"))}, stretch=stretch)
        offered = rides.where(F.col("arrival_time") >= F.col("_boarded")).groupBy("stop_id").agg(F.min("arrival_time").alias("_offer"))
        ridden += 1
        better = F.col("arrival").isNull() | (F.col("_offer") < F.col("arrival"))
        reached = cut_lineage(
            reached.join(offered, "stop_id", "full_outer").select(
                "stop_id", F.least("arrival", "_offer").alias("arrival"), F.when(better & F.col("_offer").isNotNull(), F.lit(ridden)).otherwise(F.col("round")).alias("round")
            )
        )
        if reached.where(F.col("round") == ridden).isEmpty():
            return reached.select("stop_id", "arrival")


def trip_segments(stop_times_typed: DataFrame) -> DataFrame:
    """Hops between consecutive calls with their scheduled running time."""
    calls = ordered_calls(stop_times_typed)
    return calls.where(F.col("has_next").isNotNull()).select(
        "trip_id",
        "position",
        F.col("stop_id").alias("from_stop"),
        F.col("next_stop").alias("to_stop"),
        F.col("departure_time").alias("departs"),
        F.col("next_arrival").alias("arrives"),
        (F.col("next_arrival") - F.col("departure_time")).alias("run_seconds"),
    )


def trip_time_violations(stop_times_typed: DataFrame) -> DataFrame:
    """Calls whose times run backwards: departs before arriving, or arrives before the previous departure."""
    calls = ordered_calls(stop_times_typed)
    kinds = F.array_compact(
        F.array(
            F.when(F.col("departure_time") < F.col("arrival_time"), F.lit("departs_before_arrival")),
            F.when(F.col("arrival_time") < F.col("previous_departure"), F.lit("arrives_before_previous")),
        )
    )
    return calls.select("trip_id", "position", F.explode(kinds).alias("kind"), "stop_id")


def stop_links(stop_times_typed: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Directed stop pairs served by consecutive calls, with hop and trip counts.

    The hops of a trip are counted where its calls were ordered, so that only
    figures of each pair are shuffled, not its trips.
    """
    tasks, of_long = ordering_tasks(stop_times_typed), calls_of_long_trips(stop_times_typed, stretch)

    def served(rows: DataFrame) -> DataFrame:
        hops = stretched_calls(rows, stretch, tasks, of_long).where("has_next AND stop_id IS NOT NULL AND next_stop IS NOT NULL")
        return hops.groupBy("trip_id", "_stretch", F.col("stop_id").alias("from_stop"), F.col("next_stop").alias("to_stop")).agg(
            F.count(F.lit(1)).alias("segments"), F.min(F.col("next_arrival") - F.col("departure_time")).alias("run_seconds")
        )

    links = served(stop_times_typed).select("from_stop", "to_stop", "segments", F.lit(1).alias("trips"), "run_seconds")
    # A long trip that serves a pair in several stretches is still one trip.
    again = served(of_long).groupBy("trip_id", "from_stop", "to_stop").agg((1 - F.count(F.lit(1))).alias("trips")).where("trips < 0")
    counted = links.unionByName(again.select("from_stop", "to_stop", F.lit(0).alias("segments"), "trips", F.lit(None).cast("int").alias("run_seconds")))
    return counted.groupBy("from_stop", "to_stop").agg(
        F.sum("segments").cast("long").alias("segments"), F.sum("trips").cast("long").alias("trips"), F.min("run_seconds").alias("min_run_seconds")
    )


def route_patterns(trips_typed: DataFrame, stop_times_typed: DataFrame) -> DataFrame:
    """Distinct stop sequences per (route, direction) with how many trips run each.

    A trip's pattern is built by sorting its distinct calls inside one aggregate,
    to which they are dealt out once; then patterns are counted with partial
    aggregation, so a pattern shared by thousands of trips is combined on the
    map side.
    """
    calls = stop_times_typed.select(*CALL_COLUMNS).where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL").repartition("trip_id")
    call = F.struct(
        "stop_sequence",
        "stop_id",
        F.col("arrival_time").isNull().alias("untimed"),
        "arrival_time",
        "departure_time",
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
        # Adding zero makes -0.0 and 0.0 one value.
        (F.col("shape_dist_traveled") + F.lit(0.0)).alias("distance"),
        "timepoint",
    )
    patterns = calls.groupBy("trip_id").agg(F.transform(F.array_sort(F.collect_set(call)), lambda c: c["stop_id"]).alias("pattern"))
    tr = trips_typed.select(F.col("id").alias("trip_id"), "route_id", "direction_id").where(F.col("trip_id").isNotNull()).distinct()
    joined = tr.join(patterns, "trip_id")
    return joined.groupBy("route_id", "direction_id", "pattern").agg(F.count(F.lit(1)).cast("long").alias("trips")).select(
        "route_id", "direction_id", "pattern", F.size("pattern").alias("stops"), "trips"
    )


def _bounded(df: DataFrame) -> DataFrame:
    """Merge partitions down to the session's shuffle partition count, without a shuffle."""
    limit = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(limit) if df.rdd.getNumPartitions() > limit else df


def station_roots(stops: DataFrame) -> DataFrame:
    """Top of each stop's parent-station chain, by pointer jumping.

    Each round doubles how far every unresolved stop has looked ahead, so a
    chain of length L takes about log2(L) rounds. Stops still unresolved when
    a round resolves nothing more lie on or lead into a loop.
    """
    raw = stops.select("stop_id", "parent_station").where(F.col("stop_id").isNotNull())
    ids = raw.select(F.col("stop_id").alias("_id")).distinct()
    parents = raw.groupBy("stop_id").agg(
        F.min(F.when(F.col("parent_station") != "", F.col("parent_station"))).alias("parent")
    )
    linked = parents.join(ids, parents.parent == ids._id, "left")
    # ptr: where the walk stands after `steps` steps; done: the walk ended at ptr.
    state = linked.select(
        "stop_id",
        F.when(F.col("_id").isNotNull(), F.col("parent")).otherwise(F.col("stop_id")).alias("ptr"),
        F.when(F.col("_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("steps"),
        F.col("_id").isNull().alias("done"),
        (F.col("parent").isNotNull() & F.col("_id").isNull()).alias("dangling"),
    )
    state = cut_lineage(state)
    unresolved = state.where(~F.col("done")).count()
    while unresolved > 0:
        nxt = state.select(
            F.col("stop_id").alias("_at"),
            F.col("ptr").alias("_ptr"),
            F.col("steps").alias("_steps"),
            F.col("done").alias("_done"),
            F.col("dangling").alias("_dangling"),
        )
        open_rows = state.where(~F.col("done")).join(nxt, F.col("ptr") == F.col("_at"), "left")
        advanced = open_rows.select(
            "stop_id",
            F.col("_ptr").alias("ptr"),
            (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_done").alias("done"),
            F.col("_dangling").alias("dangling"),
        )
        state = cut_lineage(_bounded(state.where(F.col("done")).unionByName(advanced)))
        now = state.where(~F.col("done")).count()
        if now == unresolved:
            break
        unresolved = now
    return state.select(
        "stop_id",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
        (F.col("done") & F.col("dangling")).alias("dangling"),
    )


def undirected_edges(links: DataFrame) -> DataFrame:
    e = links.select(F.col("from_stop").alias("a"), F.col("to_stop").alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component (least stop_id) and size for every stop that appears in a link.

    Minimum-label propagation with pointer jumping: each round every node takes
    the least label among itself and its neighbours, then the label of its
    label. Rounds grow with the logarithm of the component diameter in
    practice; each round's labels are checkpointed.
    """
    # The links are computed once; edges and nodes both come from that result.
    links = cut_lineage(links.select("from_stop", "to_stop"))
    edges = cut_lineage(undirected_edges(links))
    nodes = links.select(F.col("from_stop").alias("node")).unionByName(links.select(F.col("to_stop").alias("node"))).distinct()
    labels = nodes.join(edges.groupBy("a").agg(F.min("b").alias("m")), nodes.node == F.col("a"), "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label")
    )
    labels = cut_lineage(labels)
    while True:
        offered = edges.join(labels.select(F.col("node").alias("a"), F.col("label").alias("offer")), "a").select(
            F.col("b").alias("node"), "offer"
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        step = labels.join(best, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        hop = step.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = step.join(hop, step.label == hop._n, "left").select(
            "node", "_old", F.least("label", F.coalesce("_l", "label")).alias("label")
        )
        # The previous label travels along, so counting changes needs no join.
        jumped = cut_lineage(jumped)
        changed = jumped.where(F.col("label") != F.col("_old")).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("stop_id"), F.col("label").alias("component"), F.col("size").cast("long"))


def reachability(links: DataFrame, origin: str) -> DataFrame:
    """Least number of directed hops from ``origin`` to every reachable stop.

    Breadth-first search: each round joins only the newest frontier to the
    link table and removes stops already reached.
    """
    spark = links.sparkSession
    edges = cut_lineage(
        links.select(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    )
    reached = cut_lineage(spark.createDataFrame([(origin, 0)], "stop_id string, hops int"))
    hops = 0
    while True:
        # The frontier is read back from the checkpointed set: one write per round.
        frontier = reached.where(F.col("hops") == hops).select("stop_id")
        nxt = (
            frontier.join(edges, frontier.stop_id == edges.src)
            .select(F.col("dst").alias("stop_id"))
            .distinct()
            .join(reached.select("stop_id"), "stop_id", "left_anti")
            .select("stop_id", F.lit(hops + 1).alias("hops"))
        )
        # A union adds the new rows' partitions to the old ones; merging them
        # (without a shuffle) keeps the partition count from growing per round.
        reached = cut_lineage(_bounded(reached.unionByName(nxt)))
        hops += 1
        if reached.where(F.col("hops") == hops).isEmpty():
            break
    return reached
