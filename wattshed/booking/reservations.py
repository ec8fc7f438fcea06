"""Appointment and queue reservations: admin list, conflicts, free slots, periodic sweep and fulfilment."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from wattshed.booking.codes import (
    PileStatus,
    ReservationKind,
    ReservationStatus,
    labels,
)
from wattshed.booking.orders import ADMIN_LIST_SIZE
from wattshed.booking.stations import explode_piles
from wattshed.functions.clock import clock_text, time_literal
from wattshed.functions.parsing import parse_clock
from wattshed.functions.text import UNKNOWN, label
from wattshed.operators.frames import union_all
from wattshed.operators.grids import explode_range
from wattshed.operators.joins import salted_join
from wattshed.operators.ordering import with_rank, with_running_totals
from wattshed.runtime import materialize
from wattshed.sources.lake import Lake

RESERVATIONS_PATH = "booking/reservations"
PILE_KEY = ("station_id", "pile_no")

SLOT_MINUTES = 30
FIRST_SLOT, LAST_SLOT = 8 * 60, 21 * 60 + 30
CONFIRM_SECONDS = 30
REMINDER_MINUTES = 10
NO_SHOW_MINUTES = 15
QUEUE_LIMIT = 10

IS_OPEN = f"status in ({ReservationStatus.ACTIVE}, {ReservationStatus.ASSIGNED})"
IS_WAITING = f"kind = {ReservationKind.QUEUE} and status = {ReservationStatus.ACTIVE}"
IS_ASSIGNED = (
    f"kind = {ReservationKind.QUEUE} and status = {ReservationStatus.ASSIGNED}"
)


def with_spans(reservations: DataFrame) -> DataFrame:
    """Add ``from_minute`` and ``to_minute``; both are null unless the row is an appointment with a valid interval."""
    start = parse_clock(col("reserve_start"))
    end = parse_clock(col("reserve_end"))
    has_span = expr(
        f"kind = {ReservationKind.APPOINTMENT} and reserve_date is not null"
    ) & (start < end)
    return reservations.withColumns(
        {"from_minute": when(has_span, start), "to_minute": when(has_span, end)}
    )


def with_deadlines(reservations: DataFrame) -> DataFrame:
    """Add ``timeout_at``, ``no_show_at`` and ``remind_at`` timestamps, each null where it does not apply."""
    is_active = f"status = {ReservationStatus.ACTIVE}"
    midnight = "cast(reserve_date as timestamp_ntz)"
    return with_spans(reservations).selectExpr(
        *reservations.columns,
        f"if({IS_ASSIGNED}, expire_time, null) as timeout_at",
        f"if({is_active}, timestampadd(MINUTE, to_minute + {NO_SHOW_MINUTES}, {midnight}), null) as no_show_at",
        f"""if({is_active} and remind_sent = 0, timestampadd(MINUTE, from_minute - {REMINDER_MINUTES}, {midnight}), null)
            as remind_at""",
    )


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``list_no`` and ``group_no``. Kind/status pairs are few, so one sort computes a running count for each."""
    groups = {
        f"{kind}_{status}": (col("kind_label") == kind)
        & (col("status_label") == status)
        for kind in (*labels(ReservationKind), UNKNOWN)
        for status in (*labels(ReservationStatus), UNKNOWN)
    }
    counts = {"list_no": lit(1)} | {
        group: is_member.cast("int") for group, is_member in groups.items()
    }
    group_no = coalesce(
        *(when(is_member, col(group)) for group, is_member in groups.items())
    )
    numbered = with_running_totals(df, [desc("reservation_id")], counts)
    return numbered.select(*df.columns, "list_no", group_no.alias("group_no"))


def build_admin_list(
    reservations: DataFrame,
    stations: DataFrame,
    users: DataFrame,
    status: int | None = None,
    kind: int | None = None,
) -> DataFrame:
    """List the reservations of known users at known chargers, numbered newest first, with labels and queue position.

    The ``status`` and ``kind`` filters are pushed down to the scan. Queue positions also count unlisted entries.
    """
    for column, code in (("status", status), ("kind", kind)):
        if code is not None:
            reservations = reservations.filter(col(column) == int(code))
    waiting = reservations.filter(IS_WAITING).select(*PILE_KEY, "reservation_id")
    queue_positions = with_rank(waiting, ["reservation_id"], "place", PILE_KEY).drop(
        *PILE_KEY
    )
    chargers = explode_piles(stations, "station_name").selectExpr(
        *PILE_KEY, "station_name", "code as pile_code"
    )
    enriched = (
        reservations.join(users.select("user_id", "phone_masked"), "user_id")
        .join(chargers, list(PILE_KEY))
        .join(queue_positions, "reservation_id", "left")
        .select(
            *(
                "reservation_id",
                "user_id",
                "phone_masked",
                "station_id",
                "station_name",
                "pile_no",
                "pile_code",
            ),
            label("kind", labels(ReservationKind)).alias("kind_label"),
            label("status", labels(ReservationStatus)).alias("status_label"),
            *(
                "create_time",
                "assign_time",
                "expire_time",
                "reserve_date",
                "reserve_start",
                "reserve_end",
            ),
            zeroifnull("place").cast("int").alias("queue_position"),
        )
    )
    return _with_row_numbers(enriched).withColumn(
        "in_admin_list", col("list_no") <= ADMIN_LIST_SIZE
    )


def find_conflicts(reservations: DataFrame) -> DataFrame:
    """Find pairs of open reservations on the same charger that overlap or belong to the same user.

    Avoids a cross join per charger. Same-user pairs come from a self-join on the user id, where
    every pair is a conflict. When two intervals overlap, one starts inside the other, so each
    interval is joined only to those that start in the half-hour slots it covers.
    """
    group_keys = [*PILE_KEY, "kind"]
    payload_columns = (
        "reservation_id",
        "user_id",
        "reserve_date",
        "from_minute",
        "to_minute",
    )
    is_known_kind = f"kind in ({ReservationKind.QUEUE}, {ReservationKind.APPOINTMENT})"
    candidates = with_spans(
        reservations.filter(f"{IS_OPEN} and {is_known_kind}")
    ).select(*group_keys, *payload_columns)

    def join_pairs(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        sides = (
            df.select(*join_keys, struct(*payload_columns).alias(name))
            for df, name in ((left, "a"), (right, "b"))
        )
        return salted_join(*sides, join_keys).select(*group_keys, "a", "b")

    same_user_pairs = join_pairs(
        candidates, candidates, [*group_keys, "user_id"]
    ).filter("a.reservation_id < b.reservation_id")

    spans = candidates.filter("from_minute is not null")
    first_slot = expr(f"from_minute div {SLOT_MINUTES}")
    last_slot = expr(f"(to_minute - 1) div {SLOT_MINUTES}")
    overlapping_pairs = join_pairs(
        explode_range(spans, first_slot, last_slot, "slot"),
        spans.withColumn("slot", first_slot),
        [*group_keys, "reserve_date", "slot"],
    ).filter(
        """a.user_id != b.user_id and b.from_minute < a.to_minute
           and (a.from_minute, a.reservation_id) < (b.from_minute, b.reservation_id)"""
    )

    overlap_minutes = (
        "least(a.to_minute, b.to_minute) - greatest(a.from_minute, b.from_minute)"
    )
    has_overlap = "a.reserve_date = b.reserve_date and a.from_minute < b.to_minute and b.from_minute < a.to_minute"
    return union_all([same_user_pairs, overlapping_pairs]).selectExpr(
        "least(a.reservation_id, b.reservation_id) as first_id",
        "greatest(a.reservation_id, b.reservation_id) as second_id",
        *group_keys,
        f"if({has_overlap}, {overlap_minutes}, 0) as overlap_minutes",
        "a.user_id = b.user_id as same_user",
    )


def free_slots(reservations: DataFrame, stations: DataFrame, day: date) -> DataFrame:
    """Return each operational charger's booked intervals and free half-hour slots on ``day``."""
    # Bitmask with one bit per half-hour slot of the day, set for every slot the interval covers.
    booked_mask = f"""shiftleft(2L, int((to_minute - 1) div {SLOT_MINUTES}))
                - shiftleft(1L, int(from_minute div {SLOT_MINUTES}))"""
    bookings = (
        with_spans(reservations.filter(IS_OPEN).filter(col("reserve_date") == day))
        .filter("from_minute is not null")
        .groupBy(
            *PILE_KEY,
            concat_ws("-", "reserve_start", "reserve_end").alias("span"),
            expr(booked_mask).alias("taken"),
        )
        .agg(expr("int(count(*)) as copies"))
        .groupBy(*PILE_KEY)
        .agg(
            bit_or("taken").alias("taken"),
            expr("sort_array(collect_list(struct(span, copies))) as spans"),
        )
    )
    free_slot_starts = expr(
        f"""filter(sequence({FIRST_SLOT}, {LAST_SLOT}, {SLOT_MINUTES}),
                   start -> bit_get(coalesce(taken, 0), int(start div {SLOT_MINUTES})) = 0)"""
    )
    return (
        explode_piles(stations)
        .filter(f"not status <=> {PileStatus.FAULT}")
        .join(bookings, list(PILE_KEY), "left")
        .withColumn("free_slots", transform(free_slot_starts, clock_text))
        .selectExpr(
            *PILE_KEY,
            "coalesce(flatten(transform(spans, s -> array_repeat(s.span, s.copies))), array()) as booked",
            "free_slots",
            "size(free_slots) as free_count",
        )
    )


def plan_sweep_actions(
    reservations: DataFrame, stations: DataFrame, now: datetime
) -> DataFrame:
    """Compute the sweep action and resulting queue position for each open reservation as of ``now``."""
    due_actions = (
        with_deadlines(reservations.filter(IS_OPEN))
        .withColumn("now", time_literal(now))
        .selectExpr(
            *(
                "reservation_id",
                *PILE_KEY,
                "kind",
                "status",
                "expire_time",
                "remind_sent",
            ),
            f"int(coalesce({IS_WAITING}, false)) as waiting",
            f"""case when timeout_at <= now then 'timeout' when no_show_at <= now then 'no_show'
                     when remind_at <= now and now < timestampadd(MINUTE, {REMINDER_MINUTES}, remind_at) then 'remind'
                     else 'none' end as action""",
        )
    )
    numbered = with_running_totals(
        due_actions,
        ["reservation_id"],
        {"place": col("waiting")},
        PILE_KEY,
        totals={"timeouts": expr("int(action = 'timeout')")},
    )
    idle_chargers = (
        explode_piles(stations)
        .filter(f"status = {PileStatus.IDLE}")
        .selectExpr(*PILE_KEY, "true as is_idle")
    )
    deadline = time_literal(now + timedelta(seconds=CONFIRM_SECONDS))
    status_after = f"""case when action in ('timeout', 'no_show') then {ReservationStatus.EXPIRED}
                            when action = 'promote' then {ReservationStatus.ASSIGNED} else status end"""
    queue_position = f"""case when kind = {ReservationKind.QUEUE} and status_after = {ReservationStatus.ASSIGNED} then 0
                        when waiting = 1 then int(place) end"""
    return (
        numbered.join(idle_chargers, list(PILE_KEY), "left")
        .withColumn("place", expr("place - if(is_idle, timeouts, 0)"))
        .withColumn("action", expr("if(waiting = 1 and place <= 0, 'promote', action)"))
        .withColumn("status_after", expr(status_after))
        .withColumn("queue_position", expr(queue_position))
        .select(
            *("reservation_id", "action", "status_after"),
            when(col("action") == "promote", deadline)
            .otherwise(col("expire_time"))
            .alias("expire_after"),
            expr("if(action = 'remind', 1, remind_sent) as remind_after"),
            "queue_position",
            expr(f"coalesce(queue_position > {QUEUE_LIMIT}, false) as over_limit"),
        )
    )


def apply_notices(reservations: DataFrame, notices: DataFrame) -> DataFrame:
    """Apply the state changes recorded in ``notices``. Reservations that have since closed are left unchanged."""
    changes = notices.groupBy("reservation_id").agg(
        expr("bool_or(notice in ('timeout', 'no_show')) as lapsed"),
        expr("bool_or(notice = 'remind') as reminded"),
        expr(
            f"max(if(notice = 'promote', timestampadd(SECOND, {CONFIRM_SECONDS}, sent_at), null)) as deadline"
        ),
    )
    update_exprs = {
        "status": f"""case when lapsed then {ReservationStatus.EXPIRED}
                           when deadline is not null then {ReservationStatus.ASSIGNED} else status end""",
        "expire_time": "coalesce(deadline, expire_time)",
        "remind_sent": "if(reminded, 1, remind_sent)",
    }
    return (
        reservations.join(changes, "reservation_id", "left")
        .withColumns(
            {
                column: expr(f"if({IS_OPEN}, {sql}, {column})")
                for column, sql in update_exprs.items()
            }
        )
        .select(*reservations.columns)
    )


def sweep_reservations(
    lake: Lake, reservations: DataFrame, stations: DataFrame, now: datetime
) -> DataFrame:
    """Sweep the reservations, write the updated table, append one notice per action, and return the actions.

    Notices from previous sweeps are applied to the input first, so a reservation gets each type of
    notice at most once, whether or not the app has ingested those changes yet.
    """
    previous_notices = (
        [lake.current(RESERVATIONS_PATH).read("notices")]
        if lake.has(RESERVATIONS_PATH)
        else []
    )
    current = (
        apply_notices(reservations, *previous_notices)
        if previous_notices
        else reservations
    )
    with lake.new_version(RESERVATIONS_PATH, share_unchanged=True) as version:
        actions = version.write("actions", plan_sweep_actions(current, stations, now))
        new_notices = reservations.join(
            actions.filter("action != 'none'"), "reservation_id"
        ).select(
            "reservation_id",
            "user_id",
            *PILE_KEY,
            col("action").alias("notice"),
            time_literal(now).alias("sent_at"),
        )
        notices = version.write("notices", union_all([*previous_notices, new_notices]))
        version.write("reservations", apply_notices(reservations, notices))
    return actions


def match_appointments_to_orders(
    reservations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Match the k-th active appointment to the k-th order for each user, charger and date."""
    join_keys = ["user_id", *PILE_KEY, "reserve_date"]
    appointments = reservations.filter(
        f"kind = {ReservationKind.APPOINTMENT} and status = {ReservationStatus.ACTIVE} and reserve_date is not null"
    ).select(*join_keys, "reservation_id")
    candidate_orders = (
        orders.withColumn("reserve_date", to_date("start_time"))
        .select(*join_keys, "order_id", "start_time")
        .join(
            materialize(appointments.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
    )
    combined = union_all([appointments, candidate_orders]).withColumn(
        "is_order", col("order_id").isNotNull()
    )
    numbered = with_rank(
        combined,
        ["start_time", "order_id", "reservation_id"],
        "turn",
        [*join_keys, "is_order"],
    )
    return (
        numbered.groupBy(*join_keys, "turn")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("reservation_id", "order_id", "start_time")
            )
        )
        .filter("reservation_id is not null")
        .selectExpr(
            *("reservation_id", "user_id", "reserve_date", "order_id", "start_time"),
            f"nvl2(order_id, {ReservationStatus.FULFILLED}, {ReservationStatus.ACTIVE}) as status_after",
        )
    )
