"""Declared schema of the museum database, as plain data.

Each table lists its columns in declared order with the Spark type, whether
NULL is allowed and the character width of text columns; then its primary
key, foreign keys and value lists. Loading, auditing and quarantining all read
these specs, so a rule is stated once.

``money`` is ``decimal(18,2)``; times of day are ``long`` microseconds since
midnight; timestamps carry no time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LONG = "bigint"
DATE = "date"
TS = "timestamp_ntz"
MONEY = "decimal(18,2)"
TEXT = "string"
TIME = "bigint"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    nullable: bool = False
    width: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def label(self, table: str) -> str:
        return f"{table}({','.join(self.columns)})"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    # column -> allowed values (tuple) or inclusive numeric range (lo, hi)
    value_lists: dict = field(default_factory=dict)
    value_ranges: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def C(name, type_, nullable=False, width=None):
    return Column(name, type_, nullable, width)


def FK(columns, parent, parent_columns=None):
    columns = tuple(columns)
    return ForeignKey(columns, parent, tuple(parent_columns or columns))


ROOM = ("id_museo", "id_estructura_fisica", "id_sala")
COLLECTION = ("id_museo", "id_estructura_org", "id_coleccion")

# Allowed values of the checked text columns, as declared.
TICKET_TYPES = ("niño", "adulto", "tercera edad")
ARTWORK_TYPES = ("pintura", "escultura")
ACQUISITION_TYPES = ("comprado", "donado", "comprado a otro museo", "donado de otro museo")
FEATURED_FLAGS = ("si", "no")
PLACE_TYPES = ("ciudad", "pais")
ORG_LEVELS = ("Nivel 1", "Nivel 2", "Nivel 3", "Nivel 4")
ORG_TYPES = ("direccion", "departamento", "seccion", "subdepartamento", "subseccion")
SITE_TYPES = ("edificio", "piso", "area seccion")
CARETAKER_TYPES = ("vigilancia", "mantenimiento")
SHIFTS = ("matutino", "vesperino", "nocturno")
STAFF_ROLES = ("curador", "restaurador", "administrativo", "director")
RESPONSIBLE_ROLES = ("curador", "restaurador", "otro")

SPECS: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    SPECS[spec.name] = spec


_add(TableSpec("lugar", (
    C("id_lugar", LONG), C("nombre_lugar", TEXT, width=50),
    C("tipo", TEXT, True, 20), C("id_jerarquia", LONG, True)),
    ("id_lugar",),
    (FK(["id_jerarquia"], "lugar", ["id_lugar"]),),
    value_lists={"tipo": PLACE_TYPES}))

_add(TableSpec("obra", (
    C("id_obra", LONG), C("nombre_obra", TEXT, width=250),
    C("fecha_periodo", TEXT, width=100), C("tipo_obra", TEXT, width=9),
    C("dimensiones", TEXT, width=80), C("estilo_descripcion", TEXT, width=80),
    C("descripcion_materiales_tecnicas", TEXT, width=300)),
    ("id_obra",),
    value_lists={"tipo_obra": ARTWORK_TYPES}))

_add(TableSpec("artista", (
    C("id_artista", LONG), C("nombre_artista", TEXT, True, 60),
    C("apellido_artista", TEXT, True, 60), C("fecha_nacimiento", DATE, True),
    C("apodo_artista", TEXT, True, 60), C("fecha_muerte", DATE, True),
    C("descripcion_estilo_tecnicas", TEXT, width=300)),
    ("id_artista",)))

_add(TableSpec("art_obra", (C("id_artista", LONG), C("id_obra", LONG)),
    ("id_artista", "id_obra"),
    (FK(["id_artista"], "artista"), FK(["id_obra"], "obra"))))

_add(TableSpec("museo", (
    C("id_museo", LONG), C("nombre", TEXT, width=50),
    C("mision", TEXT, True, 350), C("fecha_fundacion", DATE), C("id_lugar", LONG)),
    ("id_museo",),
    (FK(["id_lugar"], "lugar"),)))

_add(TableSpec("resumen_hist", (
    C("id_museo", LONG), C("ano", DATE), C("hechos_hist", TEXT, width=350)),
    ("id_museo", "ano"),
    (FK(["id_museo"], "museo"),)))

_add(TableSpec("tipo_ticket_historico", (
    C("id_museo", LONG), C("fecha_inicio", TS), C("precio", MONEY),
    C("tipo_ticket", TEXT, width=15), C("fecha_fin", DATE, True)),
    ("id_museo", "fecha_inicio"),
    (FK(["id_museo"], "museo"),),
    value_lists={"tipo_ticket": TICKET_TYPES}))

_add(TableSpec("evento", (
    C("id_museo", LONG), C("id_evento", LONG), C("fecha_inicio_evento", DATE),
    C("fecha_fin_evento", DATE), C("nombre_evento", TEXT, width=150),
    C("institucion_educativa", TEXT, True, 150), C("cantidad_asistentes", LONG, True),
    C("lugar_exposicion", TEXT, True, 100), C("costo_persona", MONEY, True)),
    ("id_museo", "id_evento"),
    (FK(["id_museo"], "museo"),)))

_add(TableSpec("ticket", (
    C("id_museo", LONG), C("id_ticket", LONG), C("precio", MONEY),
    C("tipo_ticket", TEXT, width=20), C("fecha_hora_ticket", DATE)),
    ("id_museo", "id_ticket"),
    (FK(["id_museo"], "museo"),),
    value_lists={"tipo_ticket": TICKET_TYPES}))

_add(TableSpec("horario", (
    C("id_museo", LONG), C("dia", LONG), C("hora_apertura", TIME), C("hora_cierre", TIME)),
    ("id_museo", "dia"),
    (FK(["id_museo"], "museo"),),
    value_ranges={"dia": (1, 7)}))

_add(TableSpec("empleado_profesional", (
    C("id_empleado_prof", LONG), C("primer_nombre", TEXT, width=20),
    C("primer_apellido", TEXT, width=20), C("segundo_apellido", TEXT, width=20),
    C("fecha_nacimiento", DATE), C("doc_identidad", LONG),
    C("dato_contacto", TEXT, True, 100), C("segundo_nombre", TEXT, True, 20)),
    ("id_empleado_prof",)))

_add(TableSpec("formacion_profesional", (
    C("id_empleado_prof", LONG), C("id_formacion", LONG),
    C("nombre_titulo", TEXT, width=100), C("ano", DATE),
    C("descripcion_especialidad", TEXT, width=200)),
    ("id_empleado_prof", "id_formacion"),
    (FK(["id_empleado_prof"], "empleado_profesional"),)))

_add(TableSpec("idioma", (C("id_idioma", LONG), C("nombre", TEXT, width=50)),
    ("id_idioma",)))

_add(TableSpec("emp_idi", (C("id_idioma", LONG), C("id_empleado_prof", LONG)),
    ("id_idioma", "id_empleado_prof"),
    (FK(["id_idioma"], "idioma"), FK(["id_empleado_prof"], "empleado_profesional"))))

_add(TableSpec("estructura_organizacional", (
    C("id_museo", LONG), C("id_estructura_org", LONG), C("nombre", TEXT, width=100),
    C("nivel", TEXT, width=50), C("tipo", TEXT, width=50),
    C("id_jerarquia_estructura", LONG, True), C("id_jerarquia_museo", LONG, True)),
    ("id_museo", "id_estructura_org"),
    (FK(["id_jerarquia_museo", "id_jerarquia_estructura"], "estructura_organizacional",
        ["id_museo", "id_estructura_org"]),
     FK(["id_museo"], "museo")),
    value_lists={"nivel": ORG_LEVELS, "tipo": ORG_TYPES}))

_add(TableSpec("coleccion_permanente", (
    C("id_museo", LONG), C("id_estructura_org", LONG), C("id_coleccion", LONG),
    C("nombre_coleccion", TEXT, width=80), C("descripcion_caracteristica", TEXT, width=300),
    C("palabra_clave", TEXT, width=50), C("orden_recorrido", LONG)),
    COLLECTION,
    (FK(["id_museo", "id_estructura_org"], "estructura_organizacional"),)))

_add(TableSpec("estructura_fisica", (
    C("id_museo", LONG), C("id_estructura_fisica", LONG), C("nombre", TEXT, width=50),
    C("tipo_estructura", TEXT, True, 15), C("descripcion", TEXT, True, 150),
    C("direccion", TEXT, True, 250), C("id_jerarquia_museo", LONG, True),
    C("id_jerarquia_estructura", LONG, True)),
    ("id_museo", "id_estructura_fisica"),
    (FK(["id_jerarquia_museo", "id_jerarquia_estructura"], "estructura_fisica",
        ["id_museo", "id_estructura_fisica"]),
     FK(["id_museo"], "museo")),
    value_lists={"tipo_estructura": SITE_TYPES}))

_add(TableSpec("sala_exposicion", (
    C("id_museo", LONG), C("id_estructura_fisica", LONG), C("id_sala", LONG),
    C("nombre_sala", TEXT, True, 50), C("descripcion", TEXT, True, 250)),
    ROOM,
    (FK(["id_museo", "id_estructura_fisica"], "estructura_fisica"),)))

_add(TableSpec("col_sal", (
    C("id_museo_sala", LONG), C("id_estructura_fisica", LONG), C("id_sala", LONG),
    C("id_museo_coleccion", LONG), C("id_estructura_org", LONG), C("id_coleccion", LONG),
    C("orden_recorrido", LONG)),
    ("id_museo_sala", "id_estructura_fisica", "id_sala",
     "id_museo_coleccion", "id_estructura_org", "id_coleccion"),
    (FK(["id_museo_sala", "id_estructura_fisica", "id_sala"], "sala_exposicion", ROOM),
     FK(["id_museo_coleccion", "id_estructura_org", "id_coleccion"], "coleccion_permanente",
        COLLECTION))))

_add(TableSpec("hist_cierre", (
    C("id_museo", LONG), C("id_estructura_fisica", LONG), C("id_sala", LONG),
    C("fecha_ini", DATE), C("fecha_fin", DATE, True)),
    ROOM,
    (FK(ROOM, "sala_exposicion"),)))

_add(TableSpec("empleado_mantenimiento_vigilancia", (
    C("id_empleado_mantenimiento_vigilancia", LONG), C("nombre_empleado_mv", TEXT, width=20),
    C("apellido_empleado_mv", TEXT, width=20), C("doc_identidad", LONG),
    C("tipo", TEXT, width=20)),
    ("id_empleado_mantenimiento_vigilancia",),
    value_lists={"tipo": CARETAKER_TYPES}))

_add(TableSpec("asignacion_mensual", (
    C("id_museo", LONG), C("id_estructura_fisica", LONG),
    C("id_empleado_mantenimiento_vigilancia", LONG), C("mes_ano", DATE),
    C("turno", TEXT, True, 15)),
    ("id_museo", "id_estructura_fisica", "id_empleado_mantenimiento_vigilancia", "mes_ano"),
    (FK(["id_museo", "id_estructura_fisica"], "estructura_fisica"),
     FK(["id_empleado_mantenimiento_vigilancia"], "empleado_mantenimiento_vigilancia")),
    value_lists={"turno": SHIFTS}))

_add(TableSpec("historico_empleado", (
    C("id_empleado", LONG), C("id_museo", LONG), C("id_estructura_org", LONG),
    C("fecha_inicio", DATE), C("rol_empleado", TEXT, width=70), C("fecha_fin", DATE, True)),
    ("id_empleado", "id_museo", "id_estructura_org", "fecha_inicio"),
    (FK(["id_museo", "id_estructura_org"], "estructura_organizacional"),
     FK(["id_empleado"], "empleado_profesional", ["id_empleado_prof"])),
    value_lists={"rol_empleado": STAFF_ROLES}))

_add(TableSpec("historico_obra_movimiento", (
    C("id_obra", LONG), C("id_historico_obra_movimiento", LONG), C("fecha_inicio", DATE),
    C("tipo_obtencion", TEXT), C("destacada", TEXT, width=2),
    C("id_museo_sala", LONG), C("id_estructura_fisica", LONG), C("id_sala", LONG),
    C("id_museo_coleccion", LONG), C("id_estructura_org_coleccion", LONG),
    C("id_coleccion", LONG), C("id_museo_empleado", LONG),
    C("id_estructura_org_empleado", LONG), C("id_empleado", LONG),
    C("fecha_inicio_empleado", DATE), C("fecha_fin", DATE, True),
    C("valor_obra", MONEY), C("orden_recomendado", LONG, True)),
    ("id_obra", "id_historico_obra_movimiento"),
    (FK(["id_obra"], "obra"),
     FK(["id_museo_sala", "id_estructura_fisica", "id_sala"], "sala_exposicion", ROOM),
     FK(["id_museo_coleccion", "id_estructura_org_coleccion", "id_coleccion"],
        "coleccion_permanente", COLLECTION),
     FK(["id_museo_empleado", "id_estructura_org_empleado", "id_empleado",
         "fecha_inicio_empleado"], "historico_empleado",
        ["id_museo", "id_estructura_org", "id_empleado", "fecha_inicio"])),
    value_lists={"tipo_obtencion": ACQUISITION_TYPES, "destacada": FEATURED_FLAGS}))

_add(TableSpec("mantenimiento_obra", (
    C("id_obra", LONG), C("id_historico_obra_movimiento", LONG),
    C("id_mantenimiento_obra", LONG), C("actividad", TEXT, width=250),
    C("frecuencia", LONG), C("tipo_resposable", TEXT, True, 15)),
    ("id_obra", "id_historico_obra_movimiento", "id_mantenimiento_obra"),
    (FK(["id_obra", "id_historico_obra_movimiento"], "historico_obra_movimiento"),),
    value_lists={"tipo_resposable": RESPONSIBLE_ROLES}))

_add(TableSpec("historico_mantenimiento_realizado", (
    C("id_obra", LONG), C("id_historico_obra_movimiento", LONG),
    C("id_mantenimiento_obra", LONG), C("id_historico_mant_re", LONG),
    C("fecha_inicio", DATE), C("observaciones", TEXT, width=250),
    C("id_empleado", LONG), C("id_museo", LONG), C("id_estructura_org", LONG),
    C("fecha_inicio_hist_empleado", DATE), C("fecha_fin", DATE, True)),
    ("id_obra", "id_historico_obra_movimiento", "id_mantenimiento_obra",
     "id_historico_mant_re"),
    (FK(["id_empleado", "id_museo", "id_estructura_org", "fecha_inicio_hist_empleado"],
        "historico_empleado",
        ["id_empleado", "id_museo", "id_estructura_org", "fecha_inicio"]),
     FK(["id_obra", "id_historico_obra_movimiento", "id_mantenimiento_obra"],
        "mantenimiento_obra"))))

# The tables the venue network actually supplies, in load order (parents first).
SUPPLIED_TABLES = (
    "museo", "sala_exposicion", "coleccion_permanente", "horario",
    "tipo_ticket_historico", "hist_cierre", "ticket", "obra", "artista",
    "art_obra", "historico_obra_movimiento", "evento",
)
