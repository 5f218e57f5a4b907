"""Replaying artwork movements (placements) into an empty history or a stored one.

Requests enter one after another, by movement id and artwork. Whether one is
admitted depends on those admitted before it: with the same id, of the same
artwork and in the same room. Instead of walking through them, every pass
decides all requests whose answer is certain whatever becomes of the open ones;
the first open request always is, and most are decided in the first pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.checks import first_reason
from vitrina.operators.positions import replay_positions
from vitrina.operators.sizing import broadcast_if_small
from vitrina.plans.common import MOVEMENT_KEY, extend_history, write_decisions
from vitrina.session import materialise, new_run_dir
from vitrina.sources.specs import ACQUISITION_TYPES, FEATURED_FLAGS
from vitrina.sources.tables import read_table

ROOM = ["id_museo_sala", "id_estructura_fisica", "id_sala"]
COLLECTION = ["id_museo_coleccion", "id_estructura_org_coleccion", "id_coleccion"]
MOVE_ID = "id_historico_obra_movimiento"
OPEN_RULES = ["_reused", "_busy", "_late"]


def _next_admitted(value: str | Column, which: Column) -> Column:
    """``value`` of the artwork's next request among those that ``which`` chooses."""
    # Read backwards, the last one seen is the next to come.
    ahead = (Window.partitionBy("id_obra").orderBy("_stored", F.desc(MOVE_ID))
             .rowsBetween(Window.unboundedPreceding, -1))
    return F.last(F.when(which & ~F.col("_stored"), value), ignorenulls=True).over(ahead)


def _decide_certain(rows: DataFrame) -> DataFrame:
    """One pass: set each of ``OPEN_RULES`` to whether the request breaks it, or
    NULL while that is open, and ``_ok`` to whether it is admitted, or NULL."""
    admitted, possible, stored = F.col("_ok"), F.coalesce("_ok", F.lit(True)), F.col("_stored")
    start, turn = F.col("fecha_inicio"), F.struct(MOVE_ID, "id_obra")
    before = (Window.unboundedPreceding, -1)
    # Stored movements come before all requests.
    same_id = Window.partitionBy(MOVE_ID).orderBy(F.desc("_stored"), "id_obra").rowsBetween(*before)
    same_work = Window.partitionBy("id_obra").orderBy(F.desc("_stored"), MOVE_ID).rowsBetween(*before)
    featured, is_open = F.col("_featured"), F.col("_open")
    room = Window.partitionBy(*ROOM, "_apart")
    same_room = room.orderBy(MOVE_ID, "id_obra").rowsBetween(*before)

    def not_later(window) -> Column:
        def latest(which: Column) -> Column:
            return F.max(F.when(which, start)).over(window)
        return F.when(latest(admitted) >= start, True).when(latest(possible) >= start, None).otherwise(False)

    def last(which: Column, value: Column, window) -> Column:
        return F.last(F.when(which, value), ignorenulls=True).over(window)

    def met_in_store(leaves: str) -> tuple[Column, Column]:
        """The longest stay of a stored featured artwork in the room, and whether
        another artwork than the request's stays until after its turn."""
        stay = F.when(stored & featured & is_open, F.struct(
            F.isnull(leaves).alias("stays"), F.col(leaves).alias("until"), F.col("id_obra").alias("id_obra")))
        longest = F.max(stay).over(room)
        # The longest stay of any artwork but that one.
        second = F.max(F.when(F.col("id_obra") != F.col(f"{leaves}_longest.id_obra"), stay)).over(room)
        other = F.when(F.col(f"{leaves}_longest.id_obra") != F.col("id_obra"), F.col(f"{leaves}_longest")).otherwise(second)
        return longest, other["stays"] | (other["until"] > turn)

    # Of the requests, a room has one featured artwork at most, the last one admitted
    # to it, until that artwork's next movement; stored ones may be several.
    holds = featured & is_open & ~stored
    holder = F.struct(turn.alias("turn"), "id_obra", "_leaves", "_may_leave")
    other = F.col("_holder.id_obra") != F.col("id_obra")
    stays = other & F.coalesce(F.col("_holder._may_leave") > turn, F.lit(True))
    may_stay = other & F.coalesce(F.col("_holder._leaves") > turn, F.lit(True))
    waiting = F.col("_waiting").isNotNull() & F.coalesce(F.col("_waiting") > F.col("_holder.turn"), F.lit(True))
    return (rows.withColumn("_reused", not_later(same_id))
            .withColumns({"_late": not_later(same_work), "_leaves": _next_admitted(turn, admitted),
                          "_may_leave": _next_admitted(turn, possible)})
            .withColumns({f"{c}_longest": met_in_store(c)[0] for c in ("_leaves", "_may_leave")})
            .withColumns({f"{c}_met": F.coalesce(met_in_store(c)[1], F.lit(False)) for c in ("_leaves", "_may_leave")})
            .withColumns({"_holder": last(holds & admitted, holder, same_room),
                          "_waiting": last(holds & admitted.isNull(), turn, same_room)})
            .withColumn("_busy", F.when(~featured, False).when(stays | F.col("_may_leave_met"), True)
                        .when(may_stay | waiting | F.col("_leaves_met"), None).otherwise(False))
            .withColumns({rule: F.when(~stored, F.col(rule)).otherwise(False) for rule in OPEN_RULES})
            .withColumn("_ok", F.coalesce("_ok", ~(F.col("_reused") | F.col("_busy") | F.col("_late"))))
            .select(*rows.columns, *[rule for rule in OPEN_RULES if rule not in rows.columns]))


def _judge(rows: DataFrame) -> DataFrame:
    """Decide each of ``OPEN_RULES`` and ``_ok`` for all ``rows``.

    The passes carry only what the rules ask for, and after the first one only the
    artworks that an open request depends on.
    """
    featured = F.coalesce(F.col("destacada") == "si", F.lit(False))
    # Movements that are not featured have no part in a room's order and are spread by artwork.
    rows = rows.select(*MOVEMENT_KEY, "fecha_inicio", "id_museo_coleccion", "orden_recomendado", "_ok", "_stored",
                       featured.alias("_featured"), F.isnull("fecha_fin").alias("_open"),
                       *[F.when(featured, F.col(c)).alias(c) for c in ROOM], F.when(~featured, F.col("id_obra")).alias("_apart"))
    undecided = F.greatest(*[F.isnull(rule) for rule in OPEN_RULES])
    first = materialise(_decide_certain(rows))
    waiting = first.where(undecided)
    if waiting.isEmpty():
        return first
    # Whoever shares an id or, being featured, a room with an open request, and all movements of these artworks.
    works = (waiting.select("id_obra")
             .union(first.join(waiting.select(MOVE_ID).distinct(), MOVE_ID, "left_semi").select("id_obra"))
             .union(first.where("_featured").join(waiting.where("_featured").select(*ROOM).distinct(), ROOM, "left_semi")
                    .select("id_obra"))).distinct().withColumn("_near", F.lit(True))
    near = (first.withColumn("_asks", undecided).join(works, "id_obra", "left")
            .where(F.col("_near") | F.col("_asks")).drop("_near"))
    while True:
        near = materialise(_decide_certain(near))
        if near.where(undecided & F.col("_asks")).isEmpty():
            break
    return first.where(~undecided).unionByName(near.where("_asks").select(first.columns))


def movement_decisions(requests: DataFrame, obra: DataFrame, sala: DataFrame, coleccion: DataFrame,
                       history: DataFrame | None = None) -> DataFrame:
    """Movements with the first rule each breaks as ``reason``, and the end and
    position that each admitted one has once all are in.

    ``reused_id_not_later`` (an admitted movement with its id starts no earlier),
    ``room_has_featured`` (it is featured, and so is another artwork on show in
    the room), ``position_on_closed`` (it has both an end and a position),
    ``bad_date_order``, ``start_not_after_latest`` (an admitted movement of the
    artwork starts no earlier), ``null_value``, ``bad_value``, ``orphan``
    (unknown artwork, room or collection). An admitted movement ends the
    artwork's one before it. Copies of a movement count once.

    ``history`` holds movements stored before, taken as they are. The first
    admitted request of an artwork ends its latest stored movement and all open
    ones; of these, all but the latest lose their position. Stored movements are
    returned too, with ``_stored`` set and no reason.
    """
    def known(table: DataFrame, theirs: list[str], ours: list[str], mark: str) -> DataFrame:
        return table.select(*[F.col(a).alias(b) for a, b in zip(theirs, ours)], F.lit(True).alias(mark)).distinct()

    room_known = known(sala, ["id_museo", "id_estructura_fisica", "id_sala"], ROOM, "_room")
    collection_known = known(coleccion, ["id_museo", "id_estructura_org", "id_coleccion"], COLLECTION, "_collection")
    closed_position = F.col("fecha_fin").isNotNull() & F.col("orden_recomendado").isNotNull()
    bad_dates = F.col("fecha_fin") <= F.col("fecha_inicio")
    content = first_reason(
        (F.col("tipo_obtencion").isNull() | F.col("destacada").isNull() | F.col("valor_obra").isNull(), "null_value"),
        (~F.col("destacada").isin(*FEATURED_FLAGS) | ~F.col("tipo_obtencion").isin(*ACQUISITION_TYPES), "bad_value"),
        (F.col("_work").isNull() | F.col("_room").isNull() | F.col("_collection").isNull(), "orphan"))
    # Copies and artworks both meet by artwork, so the requests are shuffled once.
    rows = (requests.repartition("id_obra").dropDuplicates(MOVEMENT_KEY)
            .join(known(obra, ["id_obra"], ["id_obra"], "_work"), "id_obra", "left")
            .join(broadcast_if_small(room_known), ROOM, "left")
            .join(broadcast_if_small(collection_known), COLLECTION, "left")
            .withColumn("_content", content)
            .withColumn("_ok", F.when(closed_position | bad_dates | F.col("_content").isNotNull(), False))
            .drop("_work", "_room", "_collection").withColumn("_stored", F.lit(False)))
    if history is not None:
        rows = rows.unionByName(history.select(requests.columns).withColumns(
            {"_content": F.lit(None).cast("string"), "_ok": F.lit(True), "_stored": F.lit(True)}))
    rows = materialise(rows)
    judged = _judge(rows)
    stored, admitted, is_open = F.col("_stored"), F.col("_ok"), F.col("_open")
    own = F.struct("fecha_inicio", MOVE_ID)
    latest = own == F.max(F.when(stored, own)).over(Window.partitionBy("id_obra"))
    judged = judged.withColumns({
        "_next": _next_admitted(F.struct(MOVE_ID, "fecha_inicio"), admitted), "_latest": latest & stored})
    judged = judged.withColumn("_lost", F.when(stored & is_open & ~F.col("_latest"), F.col(f"_next.{MOVE_ID}")))
    placed = replay_positions(judged.where("_ok").withColumn("_lost_work", F.col("id_obra")), "id_museo_coleccion",
                              [MOVE_ID, "id_obra"], "id_obra", "orden_recomendado", "_placed", "_stored",
                              ["_lost", "_lost_work"])
    ends = admitted & (~stored | is_open | F.col("_latest"))
    # Only what was decided meets the whole rows again.
    decided = (judged.join(placed, MOVEMENT_KEY, "left")
               .select(*[F.col(c).alias(f"_{c}") for c in MOVEMENT_KEY], *OPEN_RULES, F.col("_ok").alias("_admitted"),
                       "_placed", F.when(ends, F.col("_next.fecha_inicio")).alias("_until")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MOVEMENT_KEY]
    reason = first_reason((F.col("_reused"), "reused_id_not_later"), (F.col("_busy"), "room_has_featured"),
                          (closed_position, "position_on_closed"), (bad_dates, "bad_date_order"),
                          (F.col("_late"), "start_not_after_latest"))
    return (rows.join(decided, same)
            .withColumn("reason", F.when(~stored, F.coalesce(reason, "_content")))
            .withColumn("fecha_fin", F.coalesce("_until", "fecha_fin"))
            .withColumn("orden_recomendado", F.when(F.col("_admitted"), F.col("_placed")).otherwise(F.col("orden_recomendado")))
            .select(*requests.columns, "reason", *(["_stored"] if history is not None else [])))


def extend_movement_history(requests: DataFrame, obra: DataFrame, sala: DataFrame, coleccion: DataFrame,
                            store_path: str, rejects_path: str) -> DataFrame:
    """Admit a batch of movements into the history at ``store_path``.

    The history is partitioned by ``id_museo_coleccion``; only the museums that gain,
    close or renumber a movement are written again (see ``extend_history``).
    """
    return extend_history(requests, lambda new, history: movement_decisions(new, obra, sala, coleccion, history),
                          MOVEMENT_KEY, store_path, rejects_path, "id_museo_coleccion")


def run_register_movements(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the movement history and the rejected requests; one decision per movement."""
    out = out_dir or new_run_dir(spark, "register_movements")
    tables = ("historico_obra_movimiento", "obra", "sala_exposicion", "coleccion_permanente")
    decided = write_decisions(movement_decisions(*[read_table(spark, base_dir, t) for t in tables]),
                              f"{out}/historico_obra_movimiento", f"{out}/rechazos")
    final = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("fecha_fin", "orden_recomendado")]
    return decided.select(*MOVEMENT_KEY, *final, "reason")
