"""Generate dirty input tables with extra nulls, extreme values, duplicates and hot keys covering a third of the rows.

All corrupted values and lines here are synthetic test data.
"""

from __future__ import annotations

import duckdb

from wattshed.sources.tables import SCHEMAS

NON_NULL_COLUMNS = {
    "public_sites": {"station_id"},
    "portal_lines": {"line_id", "json_text"},
    "app_stations": {"station_id", "station_name"},
    "app_users": {"user_id", "phone"},
    "app_orders": {"order_id", "user_id", "station_id", "pile_no"},
    "app_reservations": {"reservation_id", "user_id", "station_id", "pile_no"},
}

# Each edge-case value replaces one in N cells. The snapshot rate is low enough to leave some days complete.
CORRUPTION_ONE_IN_N = {
    "feed_stations": 10**12,
    "feed_weather": 300,
    "feed_snapshots": 20_000,
    "app_stations": 12,
    "public_sites": 12,
    "app_users": 25,
}
DEFAULT_CORRUPTION_ONE_IN_N = 500
EDGE_CASE_VALUES = {
    "DOUBLE": (
        "null",
        "'nan'::double",
        "'inf'::double",
        "'-inf'::double",
        "-0.0::double",
        "0",
    ),
    "INTEGER": ("null", "-1", "2147483647"),
    "BIGINT": ("null", "-{0}"),
    "VARCHAR": (
        "null",
        "''",
        "'  '",
        "{0} || chr(10)",
        "' ' || {0}",
        "upper({0})",
        "{0} || ', \"二\"' || chr(13) || chr(10) || '\\'",
    ),
    "TIMESTAMP": ("null", "{0} + interval 500 millisecond"),
    "DECIMAL": ("null", "0", "-{0}"),
}

HOT_KEYS = {
    "feed_sessions": ("user_id",),
    "feed_bms": ("session_id",),
    "app_orders": ("user_id",),
    "app_users": ("phone_masked",),
    "app_reservations": ("station_id", "pile_no"),
}

SESSION_JSON_TEMPLATE = """{"ObjectId2": %s, "Station_Name": " NIGHT LOT ",
              "Start_Date___Time": "%s", "End_Date___Time": "3/13/2022 04:10",
              "Charging_Time__hh_mm_ss_": "%s", "Energy__kWh_": %s}"""
EDGE_CASE_LINES = (
    SESSION_JSON_TEMPLATE % (900001, "3/13/2022 2:30", "1:44:0", "1.5e1"),
    SESSION_JSON_TEMPLATE % (900002, "2/30/2022 2:30", "100:00:00", '"7.25"'),
    SESSION_JSON_TEMPLATE % (900003, "3/13/2022 24:00", "1:00", '"NaN"'),
    SESSION_JSON_TEMPLATE % (9.5, "3/13/22 2:30", "-1:00:00", "[1]"),
    SESSION_JSON_TEMPLATE
    % (900004, "3/13/2022 2:30", "99999999999999999999999:00:00", "3")
    + " and more",
    *("", "null", "[]", "{}", "[{}]", "{}{}", "{},{}", "7", '"text"'),
    "{'ObjectId2': 1}",
    '{"ObjectId2":1},null] junk',
    '{"ObjectId2":1},{"ObjectId2":"x"}] junk',
    '{"objectid2": 5, "Address": null}',
)

EXTRA_CORRUPTION_SQL = (
    "update feed_weather set holiday = 5 where dt = (select min(dt) from feed_weather)",
    "insert into feed_stations select * replace (7001 as station_id, 0 as device_count) from feed_stations limit 1",
    "insert into feed_stations select * replace (-7002 as station_id) from feed_stations limit 1",
    """insert into feed_stations select * replace (unnest([null, null, 7003, 7003]) as station_id)
       from (from feed_stations limit 1)""",
    "insert into feed_stations select * replace (7004 as station_id, ' ' as address) from feed_stations limit 1",
    "insert into feed_snapshots select first_row.* from (from feed_snapshots limit 1) first_row, range(15000)",
    "insert into public_orders select first_row.* from (from public_orders limit 1) first_row, range(15000)",
    """update app_stations set station_name = chr(12288) || 'Twin Plaza' || chr(160) || '(' || station_id
       where station_id % 5 = 0""",
    "update app_stations set piles = [null] || piles, price_rules = price_rules || [null] where station_id % 7 = 0",
    """update app_stations
       set price_rules = [row(2, '22:00', '06:30', 1.5, null), row(null, '05:00', '24:00', 0.7, 0.1),
                          row(1, '05:00', '09:00', 0.9, 0.1), row(0, '00:00', '01:00', -1, 0.1),
                          row(0, '24:00', '01:00', 1, 0), row(1, '23:00', '00:00', 2, 0)]
       where station_id % 6 = 0""",
    """update app_users set vehicles = vehicles || [null], recharges = [null] || recharges, phone = '二345'
       where user_id % 11 = 0""",
    "update app_orders set end_time = end_time + interval 3 day where order_id % 97 = 0",
    "update app_orders set user_id = -1 where order_id % 89 = 0",
    "update app_orders set pile_no = 0 where order_id % 83 = 0",
    "update app_reservations set reserve_start = '10:05', reserve_end = '10:20' where reservation_id % 13 = 0",
    "update app_reservations set reserve_start = '10:20', reserve_end = '24:00' where reservation_id % 17 = 0",
)


def _corrupt_column_sql(table: str, column: str, data_type: str) -> str:
    value_expr = (
        f"if(hash(rowid) % 3 = 0, min({column}) filter ({column}::varchar != '') over (), {column})"
        if column in HOT_KEYS.get(table, ())
        else column
    )
    if column in NON_NULL_COLUMNS.get(table, ()):
        return f"{value_expr} as {column}"
    edge_case_values = EDGE_CASE_VALUES.get(data_type.split("(")[0], ("null",))
    cases = " ".join(
        f"when {n} then {template.format(column)}"
        for n, template in enumerate(edge_case_values)
    )
    bucket_expr = f"hash(rowid || '{column}') % {CORRUPTION_ONE_IN_N.get(table, DEFAULT_CORRUPTION_ONE_IN_N)}"
    return (
        f"(case {bucket_expr} {cases} else {value_expr} end)::{data_type} as {column}"
    )


def write_dirty_tables(source_dir: str, target_dir: str) -> str:
    """Write dirty copies of the input tables in ``source_dir`` and return ``target_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in SCHEMAS:
            source = connection.read_parquet(f"{source_dir}/{table}.parquet")
            source.to_table(f"sound_{table}")
            columns = ", ".join(
                _corrupt_column_sql(table, name, str(dtype))
                for name, dtype in zip(source.columns, source.types)
            )
            connection.sql(
                f"create table {table} as select {columns} from sound_{table}"
            )
            if table not in NON_NULL_COLUMNS and table != "feed_stations":
                connection.sql(
                    f"insert into {table} select * from {table} where rowid % 1501 = 7"
                )
                connection.sql(f"insert into {table} default values")
        for statement in EXTRA_CORRUPTION_SQL:
            connection.sql(statement)
        connection.executemany(
            "insert into portal_lines values (?, ?)",
            list(enumerate(EDGE_CASE_LINES, 10**9)),
        )
        for table in SCHEMAS:
            connection.table(table).write_parquet(f"{target_dir}/{table}.parquet")
    return target_dir
