"""Event registration and event reports.

Admission follows the registration order (ascending ``id_evento``) per
museum: a request is rejected for ``bad_date_order`` (the event must end at
least one day after it starts), then ``overlap`` with an event admitted
earlier, then ``too_long`` (name over 150 code points), then ``orphan``
(unknown museum). Rejected requests block nothing.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import month_start
from vitrina.operators.admission import admit_intervals
from vitrina.operators.ordered import with_latest_version
from vitrina.operators.tables import replace_changed_partitions
from vitrina.operators.temporal import overlapping_pairs
from vitrina.plans.common import distinct_events
from vitrina.session import new_run_dir
from vitrina.sources.tables import read_or_empty, read_table

NAME_WIDTH = 150
FOREVER = 10 ** 8  # a day that never comes
EVENT_STORE = ("id_evento long, id_museo long, fecha_inicio_evento date, fecha_fin_evento date, nombre_evento string, "
               "institucion_educativa string, cantidad_asistentes long, lugar_exposicion string, costo_persona decimal(18,2)")
DECISION_COLUMNS = ["id_evento", "id_museo", "fecha_inicio_evento", "fecha_fin_evento", "reason"]


def event_decisions(requests: DataFrame, museo: DataFrame,
                    admitted: DataFrame | None = None) -> DataFrame:
    """Decide each distinct request (all ``evento`` columns) against the
    events already ``admitted`` (id_museo, id_evento, fecha_inicio_evento,
    fecha_fin_evento) and those admitted earlier in this batch. Returns the
    request's columns plus ``reason``."""
    known = museo.select("id_museo").distinct().withColumn("_known", F.lit(True))
    r = (requests.join(known, "id_museo", "left")
         .withColumn("_bad", F.col("fecha_fin_evento") <= F.col("fecha_inicio_evento"))
         .withColumn("_block", F.when(F.char_length("nombre_evento") > NAME_WIDTH, F.lit("too_long"))
                     .when(F.col("_known").isNull(), F.lit("orphan"))))
    folded = admit_intervals(
        r.where(~F.col("_bad")), ["id_museo"], "id_evento", "id_evento",
        "fecha_inicio_evento", "fecha_fin_evento", block="_block", admitted=admitted)
    out = r.join(folded.withColumnRenamed("reason", "_fold"), "id_evento", "left")
    reason = F.when(F.col("_bad"), F.lit("bad_date_order")).otherwise(F.col("_fold"))
    return out.withColumn("reason", reason).drop("_known", "_bad", "_block", "_fold")


def register_events(evento: DataFrame, museo: DataFrame, store_path: str,
                    rejects_path: str) -> DataFrame:
    """Admit the distinct ``evento`` rows in registration order: append admitted
    events to ``store_path`` and rejected requests with their reason to
    ``rejects_path``. Events in the store stay and new ones respect them; a
    request that either folder holds keeps its decision, so a run may be repeated.
    Returns one decision per event id of this run, read back from what was written."""
    requests = evento.dropDuplicates(["id_evento"])
    admitted = read_or_empty(evento.sparkSession, store_path,
                             "id_evento long, id_museo long, fecha_inicio_evento date, fecha_fin_evento date")
    known = admitted.select("id_evento").union(read_or_empty(evento.sparkSession, rejects_path, "id_evento long"))
    again = not known.isEmpty()
    if again:
        requests = requests.join(known, "id_evento", "left_anti").select(requests.columns)
    # Fixed before the first append: decided again after it, a request would meet its own batch.
    decided = event_decisions(requests, museo, admitted if again else None).checkpoint()
    decided.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(store_path)
    decided.where(F.col("reason").isNotNull()).write.mode("append").parquet(rejects_path)
    spark = evento.sparkSession
    admitted = spark.read.parquet(store_path).withColumn("reason", F.lit(None).cast("string"))
    decisions = (admitted.select(*DECISION_COLUMNS)
                 .unionByName(spark.read.parquet(rejects_path).select(*DECISION_COLUMNS)))
    return decisions.join(evento.select("id_evento"), "id_evento", "left_semi") if again else decisions


def run_register_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "register_events")
    return register_events(read_table(spark, base_dir, "evento"), read_table(spark, base_dir, "museo"),
                           store_path=f"{out}/evento", rejects_path=f"{out}/rechazos")


def _next_free_dates(events: pa.Table, closures: pa.Table) -> pa.Table:
    """The events of one museum with ``_s`` and ``_e`` moved out of its closures.

    The events are disjoint, so the calendar bounds their number."""
    closed: list[list[int]] = []  # merged, in order
    for s, e in sorted(zip(closures["_s"].to_pylist(), closures["_e"].to_pylist())):
        if closed and s <= closed[-1][1] + 1:
            closed[-1][1] = max(closed[-1][1], e)
        else:
            closed.append([s, e])
    events = events.sort_by("id_evento")
    dates = list(zip(events["_s"].to_pylist(), events["_e"].to_pylist()))
    taken = sorted(map(list, dates))

    def in_the_way(spans: list[list[int]], s: int, e: int) -> int | None:
        """The end of the last span that shares a day with s to e."""
        at = bisect_right(spans, e, key=lambda x: x[0])
        return spans[at - 1][1] if at and spans[at - 1][1] >= s else None

    reasons = []
    for i, (start, end) in enumerate(dates):
        reasons.append(None)
        if in_the_way(closed, start, end) is None:
            continue
        taken.remove([start, end])
        s = start + 1
        while s < FOREVER:
            blocked = [x for x in (in_the_way(closed, s, s + end - start), in_the_way(taken, s, s + end - start)) if x is not None]
            if not blocked:
                break
            s = max(blocked) + 1
        if s < FOREVER:
            dates[i] = s, s + end - start
        else:
            reasons[i] = "no_free_dates"
        insort(taken, list(dates[i]))
    return pa.table({"id_evento": events["id_evento"], "_new": pa.array([s for s, _ in dates], pa.int32()),
                     "reason": pa.array(reasons, pa.string())})


def rescheduled(events: DataFrame, closures: DataFrame) -> DataFrame:
    """Admitted ``events`` with ``dias_aplazado`` and ``reason``, moved out of their museums' closures.

    By ``id_evento``, an event that shares a day with a closure moves to the next
    start at which it meets neither a closure nor another event, keeping its
    length; without one (``no_free_dates``) it stays. Closures without an end never end.
    """
    shut = closures.select("id_museo", F.unix_date("fecha_ini").alias("_s"),
                           F.coalesce(F.unix_date("fecha_fin"), F.lit(FOREVER)).alias("_e")).where("_s <= _e").distinct()
    days = events.select("id_museo", "id_evento", F.unix_date("fecha_inicio_evento").alias("_s"),
                         F.unix_date("fecha_fin_evento").alias("_e"))
    moved = (days.groupBy("id_museo").cogroup(shut.groupBy("id_museo"))
             .applyInArrow(_next_free_dates, "id_evento long, _new int, reason string"))
    later = F.col("_new") - F.unix_date("fecha_inicio_evento")
    return (events.join(moved, "id_evento").withColumn("dias_aplazado", later)
            .withColumns({c: F.date_add(c, F.col("dias_aplazado")) for c in ("fecha_inicio_evento", "fecha_fin_evento")})
            .select(*events.columns, "dias_aplazado", "reason"))


def reschedule_stored_events(spark: SparkSession, store_path: str, closures: DataFrame) -> DataFrame:
    """Move the events stored at ``store_path``, partitioned by ``id_museo``, out of closures.

    Only museums with a moved event are written again. Returns every event as it is
    now, as ``rescheduled`` does.
    """
    stored = spark.read.schema(EVENT_STORE).parquet(store_path)
    moved = rescheduled(stored, closures).checkpoint()
    replace_changed_partitions(moved.select(stored.columns), stored, store_path, "id_museo")
    return moved


def run_reschedule_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit the event requests into a store, then move those that meet a closure."""
    store = f"{out_dir or new_run_dir(spark, 'reschedule_events')}/evento"
    decided = event_decisions(read_table(spark, base_dir, "evento").dropDuplicates(["id_evento"]), read_table(spark, base_dir, "museo"))
    names = [c.split()[0] for c in EVENT_STORE.split(", ")]
    decided.where("reason IS NULL").select(names).write.partitionBy("id_museo").parquet(store)
    return reschedule_stored_events(spark, store, read_table(spark, base_dir, "hist_cierre")).select(
        "id_evento", "id_museo", "fecha_inicio_evento", "fecha_fin_evento", "dias_aplazado", "reason")


# Sequential by nature: a recursive walk over the requests in registration
# order, carrying the admitted intervals of each museum.
REGISTER_EVENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (id_evento) * FROM evento ORDER BY id_evento),
q AS (SELECT row_number() OVER (ORDER BY id_evento) AS n, e.*,
             e.id_museo IN (SELECT id_museo FROM museo) AS known FROM e),
walk(n, id_evento, reason, admitted) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, []::STRUCT(m BIGINT, s DATE, f DATE)[]
  UNION ALL
  SELECT q.n, q.id_evento, d.reason,
         CASE WHEN d.reason IS NULL
              THEN list_append(w.admitted, {'m': q.id_museo, 's': q.fecha_inicio_evento, 'f': q.fecha_fin_evento})
              ELSE w.admitted END
  FROM walk w JOIN q ON q.n = w.n + 1,
  LATERAL (SELECT CASE
     WHEN q.fecha_fin_evento <= q.fecha_inicio_evento THEN 'bad_date_order'
     WHEN len(list_filter(w.admitted, lambda x: x.m = q.id_museo AND x.s <= q.fecha_fin_evento
                                          AND q.fecha_inicio_evento <= x.f)) > 0 THEN 'overlap'
     WHEN length(q.nombre_evento) > 150 THEN 'too_long'
     WHEN NOT q.known THEN 'orphan' END AS reason) d)
SELECT q.id_evento, q.id_museo, q.fecha_inicio_evento, q.fecha_fin_evento, w.reason
FROM walk w JOIN q ON q.n = w.n
"""


def event_overlap_pairs(evento: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Unordered pairs of well-ordered events of one museum sharing at least
    one day, with the number of shared days. Registration order plays no part.

    The overlap join runs on (museum, 30-day bucket), so candidates are
    events that share a bucket, not every pair of a museum's events.
    """
    e = (distinct_events(evento, "id_museo", "fecha_inicio_evento", "fecha_fin_evento")
         .where(F.col("fecha_fin_evento") >= F.col("fecha_inicio_evento")))
    a = e.select("id_museo", F.col("id_evento").alias("id_evento_a"),
                 F.col("fecha_inicio_evento").alias("_sa"), F.col("fecha_fin_evento").alias("_ea"))
    b = e.select("id_museo", F.col("id_evento").alias("id_evento_b"),
                 F.col("fecha_inicio_evento").alias("_sb"), F.col("fecha_fin_evento").alias("_eb"))
    pairs = overlapping_pairs(a, b, ["id_museo"], "_sa", "_ea", "_sb", "_eb", bucket_days)
    shared = F.datediff(F.least("_ea", "_eb"), F.greatest("_sa", "_sb")) + 1
    return (pairs.where(F.col("id_evento_a") < F.col("id_evento_b"))
            .select("id_museo", "id_evento_a", "id_evento_b", shared.cast("int").alias("dias_comunes")))


def run_event_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_overlap_pairs(read_table(spark, base_dir, "evento"))


EVENT_OVERLAP_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT ON (id_evento) * FROM evento WHERE fecha_fin_evento >= fecha_inicio_evento
           ORDER BY id_evento)
SELECT a.id_museo, a.id_evento AS id_evento_a, b.id_evento AS id_evento_b,
       CAST(least(a.fecha_fin_evento, b.fecha_fin_evento) - greatest(a.fecha_inicio_evento,
            b.fecha_inicio_evento) + 1 AS INTEGER) AS dias_comunes
FROM e a JOIN e b ON a.id_museo = b.id_museo AND a.id_evento < b.id_evento
 AND a.fecha_inicio_evento <= b.fecha_fin_evento AND b.fecha_inicio_evento <= a.fecha_fin_evento
"""


def event_attendance_monthly(evento: DataFrame) -> DataFrame:
    """Events, attendees and events without an attendance figure per museum
    and month of start."""
    e = distinct_events(evento, "id_museo", "fecha_inicio_evento", "cantidad_asistentes")
    return (e.groupBy("id_museo", month_start("fecha_inicio_evento").alias("mes"))
            .agg(F.count(F.lit(1)).alias("n_eventos"),
                 F.sum(F.coalesce("cantidad_asistentes", F.lit(0))).cast("bigint").alias("asistentes"),
                 F.count(F.when(F.col("cantidad_asistentes").isNull(), 1)).alias("n_sin_dato")))


def run_event_attendance_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_attendance_monthly(read_table(spark, base_dir, "evento"))


EVENT_ATTENDANCE_MONTHLY_SQL = """
SELECT id_museo, CAST(date_trunc('month', fecha_inicio_evento) AS DATE) AS mes, count(*) AS n_eventos,
       CAST(sum(coalesce(cantidad_asistentes, 0)) AS BIGINT) AS asistentes,
       count(*) FILTER (WHERE cantidad_asistentes IS NULL) AS n_sin_dato
FROM (SELECT DISTINCT ON (id_evento) * FROM evento ORDER BY id_evento) GROUP BY 1, 2
"""


def events_during_closures(evento: DataFrame, closures: DataFrame, until=None,
                           bucket_days: int = 30) -> DataFrame:
    """Well-ordered events (end on or after start) that share at least one
    day with a closure of any room of their museum, with the number of
    closure rows they meet. An open closure runs to ``until`` (2025-12-31
    by default); closures ending before they start cover nothing. The
    overlap join runs on (museum, 30-day bucket)."""
    limit = F.lit(until or dt.date(2025, 12, 31)).cast("date")
    e = (distinct_events(evento, "id_museo", "fecha_inicio_evento", "fecha_fin_evento")
         .where(F.col("fecha_fin_evento") >= F.col("fecha_inicio_evento")))
    c = (closures.select("id_museo", F.col("fecha_ini").alias("_ci"),
                         F.coalesce("fecha_fin", limit).alias("_cf"))
         .where(F.col("_ci") <= F.col("_cf")))
    pairs = overlapping_pairs(e, c, ["id_museo"], "fecha_inicio_evento", "fecha_fin_evento",
                              "_ci", "_cf", bucket_days)
    return (pairs.groupBy("id_evento", "id_museo", "fecha_inicio_evento", "fecha_fin_evento")
            .agg(F.count(F.lit(1)).alias("n_cierres")))


def run_events_during_closures(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_during_closures(read_table(spark, base_dir, "evento"),
                                  read_table(spark, base_dir, "hist_cierre"))


EVENTS_DURING_CLOSURES_SQL = """
WITH e AS (SELECT DISTINCT ON (id_evento) id_evento, id_museo, fecha_inicio_evento, fecha_fin_evento
           FROM evento WHERE fecha_fin_evento >= fecha_inicio_evento ORDER BY id_evento),
c AS (SELECT id_museo, fecha_ini AS ci, coalesce(fecha_fin, DATE '2025-12-31') AS cf FROM hist_cierre
      WHERE fecha_ini <= coalesce(fecha_fin, DATE '2025-12-31'))
SELECT e.id_evento, e.id_museo, e.fecha_inicio_evento, e.fecha_fin_evento, count(*) AS n_cierres
FROM e JOIN c ON c.id_museo = e.id_museo AND c.ci <= e.fecha_fin_evento AND e.fecha_inicio_evento <= c.cf
GROUP BY 1, 2, 3, 4
"""


def event_overlap_counts(evento: DataFrame) -> DataFrame:
    """Per event, how many other events of its museum share a day with it.

    Those are the events begun by its last day less those over before its first.
    Both are running counts over the days of a museum, so that no pairs are made.
    Events that end before they start take up no day and share none.
    """
    events = distinct_events(evento, "id_museo", "fecha_inicio_evento", "fecha_fin_evento")
    lasting = events.where(F.col("fecha_fin_evento") >= F.col("fecha_inicio_evento"))

    def marks(day: str, begun: int) -> DataFrame:
        return lasting.select("id_museo", F.col(day).alias("_day"), F.lit(begun).alias("_begun"),
                              F.lit(1 - begun).alias("_over"))

    days = (marks("fecha_inicio_evento", 1).unionByName(marks("fecha_fin_evento", 0))
            .groupBy("id_museo", "_day").agg(F.sum("_begun").alias("_begun"), F.sum("_over").alias("_over")))
    so_far = Window.partitionBy("id_museo").orderBy("_day")
    days = days.select("id_museo", "_day", F.sum("_begun").over(so_far).alias("_begun"),
                       (F.sum("_over").over(so_far) - F.col("_over")).alias("_over"))
    shared = (lasting.join(days.select("id_museo", F.col("_day").alias("fecha_fin_evento"), "_begun"),
                           ["id_museo", "fecha_fin_evento"])
              .join(days.select("id_museo", F.col("_day").alias("fecha_inicio_evento"), "_over"),
                    ["id_museo", "fecha_inicio_evento"])
              .select("id_evento", "id_museo", (F.col("_begun") - F.col("_over") - 1).alias("n_solapados")))
    return shared.unionByName(events.where(F.col("fecha_fin_evento") < F.col("fecha_inicio_evento"))
                              .select("id_evento", "id_museo", F.lit(0).cast("long").alias("n_solapados")))


def run_event_overlap_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_overlap_counts(read_table(spark, base_dir, "evento"))


EVENT_OVERLAP_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT id_evento, id_museo, fecha_inicio_evento AS s, fecha_fin_evento AS f FROM evento)
SELECT a.id_evento, a.id_museo, count(b.id_evento) AS n_solapados
FROM e a LEFT JOIN e b ON b.id_museo = a.id_museo AND b.id_evento <> a.id_evento AND b.s <= a.f AND a.s <= b.f
     AND a.s <= a.f AND b.s <= b.f
GROUP BY ALL
"""


def newest_artwork_at_events(evento: DataFrame, movements: DataFrame) -> DataFrame:
    """Per event, the artwork that came to its museum's rooms last, up to the day
    the event starts, and the day it came: the one to announce in the programme.

    Of artworks that came on one day, that with the greatest id counts. Both are
    null where none had come.
    """
    events = distinct_events(evento, "id_museo", "fecha_inicio_evento")
    placed = movements.select(F.col("id_museo_sala").alias("id_museo"), F.col("fecha_inicio").alias("fecha_llegada"), "id_obra")
    return with_latest_version(events, placed, ["id_museo"], "fecha_inicio_evento", "fecha_llegada",
                               ["id_obra", "fecha_llegada"])


def run_newest_artwork_at_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_artwork_at_events(read_table(spark, base_dir, "evento"),
                                    read_table(spark, base_dir, "historico_obra_movimiento"))


NEWEST_ARTWORK_AT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT id_evento, id_museo, fecha_inicio_evento FROM evento),
placed AS (SELECT id_museo_sala, fecha_inicio, max(id_obra) AS id_obra FROM historico_obra_movimiento
           WHERE id_museo_sala IS NOT NULL AND fecha_inicio IS NOT NULL GROUP BY ALL)
SELECT e.*, p.id_obra, p.fecha_inicio AS fecha_llegada
FROM e ASOF LEFT JOIN placed p ON p.id_museo_sala = e.id_museo AND p.fecha_inicio <= e.fecha_inicio_evento
"""
