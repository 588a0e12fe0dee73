"""Reference SQL (DuckDB dialect) for the queries, written independently of the Spark plans.

Each constant is one SQL statement over the raw tables registered as views
under their own names (``price_rows``, ``product_feed``, ``store_feed``,
``file_arrivals``).  The tests run them in DuckDB and compare with the Spark
results.  Row order of the catalogue and the store file comes from
``row_number() OVER ()`` over the scan, which DuckDB keeps in file order.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip sees it (RE2's \s is ASCII only).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^{_WS}+', ''), '{_WS}+$', '')"


def _tidy(x: str) -> str:
    s = _strip(x)
    return f"(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)))"


def _repair(x: str) -> str:
    r = f"replace({x}, '.0', '')"
    return f"(CASE WHEN length({r}) < 13 THEN lpad({r}, 13, '0') ELSE {r} END)"


def _week(file_name: str, sheet: str) -> str:
    return (
        f"(CASE WHEN {sheet} IS NOT NULL THEN split_part({sheet}, '_', 2) "
        f"ELSE split_part(split_part({file_name}, '_', 3), '.', 1) END)"
    )


def _pack(x: str) -> str:
    toks = f"string_split_regex({_strip(x)}, '{_WS}+')"
    q = f"(CASE WHEN isfinite(TRY_CAST({toks}[1] AS DOUBLE)) THEN TRY_CAST({toks}[1] AS DOUBLE) END)"
    u = f"{toks}[2]"
    q2 = f"(CASE WHEN {u} IN ('kg', 'lt') THEN {q} * 1000 ELSE {q} END)"
    u2 = f"(CASE {u} WHEN 'kg' THEN 'gr' WHEN 'lt' THEN 'ml' WHEN 'cc' THEN 'ml' ELSE {u} END)"
    return f"(CAST({q2} AS VARCHAR) || ' ' || {u2})"


_BEFORE_DIGIT = r"regexp_extract(nombre, '^(\P{Nd}*)', 1)"

PRODUCT_CTES = f"""
pf AS (SELECT *, row_number() OVER () AS rn FROM product_feed),
named AS (
  SELECT rn, id, presentacion, categoria1, categoria2, categoria3,
         {_tidy('marca')} AS marca,
         {_tidy(_BEFORE_DIGIT)} AS nombre
  FROM pf),
cleaned AS (
  SELECT rn, id, marca,
         replace(nombre, strip_accents(lower(marca)), '') AS nombre,
         {_pack('presentacion')} AS presentacion,
         CASE WHEN length(id) = 13 THEN id ELSE string_split(id, '-')[3] END AS codigoEAN
  FROM named WHERE nombre IS NOT NULL AND marca IS NOT NULL),
marca AS (
  SELECT row_number() OVER (ORDER BY m) AS marcaId, marca
  FROM (SELECT marca, min(rn) AS m FROM cleaned GROUP BY marca)),
branded AS (SELECT c.*, b.marcaId FROM cleaned c JOIN marca b ON c.marca = b.marca),
producto AS (
  SELECT row_number() OVER (ORDER BY m) AS productoId, nombre, presentacion, marcaId, codigoEAN
  FROM (SELECT nombre, presentacion, marcaId, codigoEAN, min(rn) AS m FROM branded GROUP BY ALL)),
crosswalk AS (
  SELECT p.productoId, b.id AS antiguoId
  FROM branded b JOIN producto p
    ON b.nombre IS NOT DISTINCT FROM p.nombre AND b.presentacion IS NOT DISTINCT FROM p.presentacion
   AND b.marcaId IS NOT DISTINCT FROM p.marcaId AND b.codigoEAN IS NOT DISTINCT FROM p.codigoEAN)
"""

STORE_CTES = f"""
sf AS (SELECT *, row_number() OVER () AS rn FROM store_feed),
comercio_bandera AS (
  SELECT row_number() OVER (ORDER BY m) AS comercioBanderaId, banderaId, comercioId, banderaDescripcion, comercioRazonSocial
  FROM (SELECT banderaId, comercioId, banderaDescripcion, comercioRazonSocial, min(rn) AS m FROM sf GROUP BY ALL)),
tipo_sucursal AS (
  SELECT row_number() OVER (ORDER BY m) AS tipoSucursalId, sucursalTipo
  FROM (SELECT sucursalTipo, min(rn) AS m FROM sf GROUP BY ALL)),
provincia AS (
  SELECT row_number() OVER (ORDER BY m) AS provinciaId, provincia
  FROM (SELECT provincia, min(rn) AS m FROM sf GROUP BY ALL)),
localidad AS (
  SELECT row_number() OVER (ORDER BY m) AS localidadId, localidad, provinciaId
  FROM (SELECT p.provinciaId, {_tidy('s.localidad')} AS localidad, min(s.rn) AS m
        FROM sf s JOIN provincia p ON s.provincia IS NOT DISTINCT FROM p.provincia GROUP BY ALL)),
sucursal AS (
  SELECT s.id AS sucursalId, {_tidy('s.sucursalNombre')} AS sucursalNombre, b.comercioBanderaId, t.tipoSucursalId,
         l.localidadId, {_tidy('s.direccion')} AS direccion,
         CASE WHEN isnan(s.lat) THEN NULL ELSE s.lat END AS latitud,
         CASE WHEN isnan(s.lng) THEN NULL ELSE s.lng END AS longitud
  FROM sf s
  JOIN comercio_bandera b ON s.banderaId IS NOT DISTINCT FROM b.banderaId AND s.comercioId IS NOT DISTINCT FROM b.comercioId
   AND s.banderaDescripcion IS NOT DISTINCT FROM b.banderaDescripcion
   AND s.comercioRazonSocial IS NOT DISTINCT FROM b.comercioRazonSocial
  JOIN tipo_sucursal t ON s.sucursalTipo IS NOT DISTINCT FROM t.sucursalTipo
  JOIN provincia p ON s.provincia IS NOT DISTINCT FROM p.provincia
  JOIN localidad l ON l.provinciaId = p.provinciaId AND l.localidad IS NOT DISTINCT FROM {_tidy('s.localidad')})
"""

WEEK_CTES = f"""
firsts AS (SELECT file_name, min(received_at) AS fr FROM price_rows GROUP BY file_name),
weeks AS (
  SELECT p.*, f.fr, {_week('p.file_name', 'p.sheet')} AS semanaId
  FROM price_rows p JOIN firsts f ON p.file_name = f.file_name AND p.received_at = f.fr)
"""


def _load_ctes(first_week: str | None, by_arrival: bool, where: str = "TRUE", start: int = 1) -> str:
    initial = "FALSE" if first_week is None else f"(semanaId = '{first_week}')"
    arrival = "CASE WHEN initial THEN NULL ELSE fr END" if by_arrival else "NULL"
    return f"""
kept AS (SELECT *, {initial} AS initial FROM weeks
         WHERE producto_id IS NOT NULL AND sucursal_id IS NOT NULL AND {where}),
keyed AS (
  SELECT *, row_number() OVER () AS line, CASE WHEN initial THEN producto_id ELSE {_repair('producto_id')} END AS code,
         CASE WHEN initial THEN sucursal_id WHEN sucursal_id LIKE '%00:00:00%' THEN 'Sin dato' ELSE sucursal_id END AS sucursalId
  FROM kept),
xw AS (SELECT DISTINCT antiguoId, productoId FROM crosswalk),
expanded AS (SELECT k.*, x.productoId FROM keyed k LEFT JOIN xw x ON k.code = x.antiguoId),
numbered AS (
  SELECT *, {start - 1} + row_number() OVER (
    ORDER BY CASE WHEN initial THEN 0 ELSE 1 END, {arrival} NULLS FIRST, file_name NULLS FIRST,
             sheet NULLS FIRST, line_no NULLS FIRST, line, productoId NULLS FIRST) AS precioId
  FROM expanded),
facts AS (
  SELECT precioId, CAST(NULLIF(precio, '') AS DOUBLE) AS precio, productoId, sucursalId, semanaId
  FROM numbered
  WHERE initial OR (coalesce(precio, '') <> '' AND productoId IS NOT NULL)),
rejects AS (
  SELECT precioId, precio, productoId, sucursalId, semanaId, producto_id,
         CAST(CASE WHEN productoId IS NULL THEN 1 ELSE 0 END AS INTEGER) AS tipoError
  FROM numbered, (VALUES (1), (2)) AS rule(k)
  WHERE NOT initial AND ((k = 1 AND coalesce(precio, '') = '') OR (k = 2 AND productoId IS NULL)))
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


BUILD = _with(PRODUCT_CTES, WEEK_CTES, _load_ctes("20210104", True))

BUILD_PRICE_FACTS = BUILD + "SELECT * FROM facts"
LOAD_WEEK = _with(PRODUCT_CTES, WEEK_CTES, _load_ctes(None, False, "semanaId = '20210111'")) + "SELECT * FROM facts"
LOAD_WEEK_REJECTS = (
    _with(PRODUCT_CTES, WEEK_CTES, _load_ctes(None, False, "semanaId = '20210111'")) + "SELECT * FROM rejects"
)
LOAD_FIRST_WEEK = (
    _with(PRODUCT_CTES, WEEK_CTES, _load_ctes("20210104", True, "semanaId = '20210104'")) + "SELECT * FROM facts"
)

STORE_AVERAGE_PRICE = BUILD + """
SELECT sucursalId, count(*) AS n, avg(precio) AS avg_precio FROM facts
WHERE precio IS NOT NULL AND sucursalId = '9-1-688' GROUP BY sucursalId"""

STORE_AVERAGE_FROM_RAW = _with(PRODUCT_CTES, WEEK_CTES) + f"""
SELECT sucursalId, count(*) AS n, avg(CAST(precio AS DOUBLE)) AS avg_precio
FROM (SELECT w.precio, CASE WHEN w.sucursal_id LIKE '%00:00:00%' THEN 'Sin dato' ELSE w.sucursal_id END AS sucursalId, x.productoId
      FROM weeks w JOIN (SELECT DISTINCT antiguoId, productoId FROM crosswalk) x ON {_repair('w.producto_id')} = x.antiguoId
      WHERE w.producto_id IS NOT NULL AND w.sucursal_id IS NOT NULL AND coalesce(w.precio, '') <> '')
WHERE sucursalId = '9-1-688' GROUP BY sucursalId"""

CHAIN_AVERAGE_PRICE = BUILD + """
SELECT regexp_extract(sucursalId, '^([0-9]+-[0-9]+)-[0-9]+$', 1) AS chain, semanaId, count(*) AS n, avg(precio) AS avg_precio
FROM facts WHERE precio IS NOT NULL AND regexp_full_match(sucursalId, '[0-9]+-[0-9]+-[0-9]+')
GROUP BY ALL"""

BRAND_AVERAGE_PRICE = BUILD + """
SELECT m.marca, f.semanaId, count(*) AS n, avg(f.precio) AS avg_precio, min(f.precio) AS min_precio, max(f.precio) AS max_precio
FROM facts f JOIN producto p ON f.productoId = p.productoId JOIN marca m ON p.marcaId = m.marcaId
WHERE f.precio IS NOT NULL GROUP BY ALL"""

PROVINCE_AVERAGE_PRICE = _with(PRODUCT_CTES, STORE_CTES, WEEK_CTES, _load_ctes("20210104", True)) + """
SELECT pr.provincia, f.semanaId, count(*) AS n, avg(f.precio) AS avg_precio
FROM facts f JOIN sucursal s ON f.sucursalId = s.sucursalId JOIN localidad l ON s.localidadId = l.localidadId
JOIN provincia pr ON l.provinciaId = pr.provinciaId
WHERE f.precio IS NOT NULL GROUP BY ALL"""

WEEKLY_STORE_COVERAGE = BUILD + """
SELECT semanaId, count(*) AS facts,
       count(DISTINCT CASE WHEN sucursalId IN (SELECT id FROM store_feed) THEN sucursalId END) AS stores,
       count(DISTINCT productoId) AS products
FROM facts GROUP BY semanaId"""

PRODUCT_PRICE_SPREAD_BY_WEEK = BUILD + """
SELECT productoId, semanaId, count(*) AS n, count(DISTINCT sucursalId) AS stores, min(precio) AS min_precio,
       max(precio) AS max_precio, avg(precio) AS avg_precio
FROM facts WHERE precio IS NOT NULL AND productoId IS NOT NULL GROUP BY ALL"""

WEEK_OVER_WEEK_PRICE_CHANGE = BUILD + """
SELECT productoId, sucursalId, semanaId, avg_precio,
       lag(semanaId) OVER w AS prev_semanaId,
       CASE WHEN lag(avg_precio) OVER w <> 0 THEN avg_precio / lag(avg_precio) OVER w - 1 END AS pct_change
FROM (SELECT productoId, sucursalId, semanaId, avg(precio) AS avg_precio FROM facts
      WHERE precio IS NOT NULL AND productoId IS NOT NULL AND sucursalId <> 'Sin dato' GROUP BY ALL)
WINDOW w AS (PARTITION BY productoId, sucursalId ORDER BY semanaId)"""

PRICE_HISTORY = BUILD + """,
weekly AS (
  SELECT productoId, sucursalId, semanaId, arg_max(precio, precioId) AS precio FROM facts
  WHERE precio IS NOT NULL AND productoId IS NOT NULL AND sucursalId <> 'Sin dato' GROUP BY ALL),
marked AS (
  SELECT *, lag(precio) OVER w IS DISTINCT FROM precio AS opens FROM weekly WINDOW w AS (PARTITION BY productoId, sucursalId ORDER BY semanaId)),
runs AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY productoId, sucursalId ORDER BY semanaId) AS period FROM marked),
periods AS (
  SELECT productoId, sucursalId, min(semanaId) AS valid_from, min(precio) AS precio, count(*) AS weeks FROM runs
  GROUP BY productoId, sucursalId, period)
SELECT *, lead(valid_from) OVER (PARTITION BY productoId, sucursalId ORDER BY valid_from) AS valid_to FROM periods"""

PRICE_CHANGE_BY_CHAIN = BUILD + """,
priced AS (
  SELECT regexp_extract(sucursalId, '^([0-9]+-[0-9]+)-[0-9]+$', 1) AS chain, semanaId, productoId, avg(precio) AS precio FROM facts
  WHERE precio > 0 AND productoId IS NOT NULL AND regexp_full_match(sucursalId, '[0-9]+-[0-9]+-[0-9]+') GROUP BY ALL),
chain_weeks AS (
  SELECT *, lag(semanaId) OVER (PARTITION BY chain ORDER BY semanaId) AS prev FROM (SELECT DISTINCT chain, semanaId FROM priced))
SELECT w.chain, w.semanaId, w.prev AS prev_semanaId, count(b.precio) AS products, exp(avg(ln(a.precio / b.precio))) AS price_ratio
FROM chain_weeks w JOIN priced a ON a.chain = w.chain AND a.semanaId = w.semanaId
LEFT JOIN priced b ON b.chain = w.chain AND b.semanaId = w.prev AND b.productoId = a.productoId
GROUP BY ALL"""

CHEAPEST_NEARBY_STORE = _with(PRODUCT_CTES, STORE_CTES, WEEK_CTES, _load_ctes("20210104", True)) + """,
places AS (SELECT sucursalId, radians(latitud) AS lat, radians(longitud) AS lng FROM sucursal WHERE latitud IS NOT NULL AND longitud IS NOT NULL),
near AS (
  SELECT a.sucursalId, b.sucursalId AS other, a.sucursalId <> b.sucursalId AS away,
    12742 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS km
  FROM places a, places b),
priced AS (
  SELECT semanaId, productoId, sucursalId, min(precio) AS precio FROM facts
  WHERE precio > 0 AND productoId IS NOT NULL AND sucursalId IN (SELECT sucursalId FROM places) GROUP BY ALL)
SELECT p.semanaId, p.productoId, p.sucursalId, p.precio, q.precio AS best_precio, q.sucursalId AS best_sucursalId, n.km AS distance_km
FROM priced p JOIN near n ON n.sucursalId = p.sucursalId AND n.km <= 10
JOIN priced q ON q.sucursalId = n.other AND q.semanaId = p.semanaId AND q.productoId = p.productoId
QUALIFY row_number() OVER (PARTITION BY p.semanaId, p.productoId, p.sucursalId ORDER BY q.precio, n.away, n.km, q.sucursalId) = 1"""

UNKNOWN_PRODUCT_CODES = BUILD + """
SELECT producto_id, count(DISTINCT precioId) AS lines, min(semanaId) AS first_week, max(semanaId) AS last_week
FROM rejects WHERE tipoError = 1 GROUP BY producto_id"""

NEXT_PRICE_ID = BUILD + """
SELECT CAST(coalesce(max(precioId), 0) + 1 AS BIGINT) AS next_id
FROM (SELECT precioId FROM facts UNION ALL SELECT precioId FROM rejects)"""

LAST_PRICE_ID_LITERAL = BUILD + """
SELECT precioId, productoId FROM facts ORDER BY productoId DESC NULLS LAST, precioId DESC LIMIT 1"""

REJECT_SUMMARY_BY_FILE = _with(PRODUCT_CTES, WEEK_CTES) + f"""
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE nk) AS null_keys,
       count(*) FILTER (WHERE NOT nk AND coalesce(precio, '') = '') AS missing_price,
       count(*) FILTER (WHERE NOT nk AND NOT known) AS unknown_product,
       count(*) FILTER (WHERE NOT nk AND coalesce(precio, '') <> '' AND known) AS clean
FROM (SELECT file_name, precio, (producto_id IS NULL OR sucursal_id IS NULL) AS nk,
             {_repair('producto_id')} IN (SELECT antiguoId FROM crosswalk) AS known
      FROM weeks)
GROUP BY file_name"""

BUILD_PRODUCT_TABLES = _with(PRODUCT_CTES) + "SELECT * FROM producto"
BRAND_TABLE = _with(PRODUCT_CTES) + "SELECT * FROM marca"
PRODUCT_CROSSWALK = _with(PRODUCT_CTES) + "SELECT * FROM crosswalk"
CLEAN_PRODUCT_ROWS = _with(PRODUCT_CTES) + "SELECT id, marca, nombre, presentacion, codigoEAN FROM cleaned"
PRODUCT_ERROR_ROWS = _with(PRODUCT_CTES) + """
SELECT id AS antiguoId, marca, nombre, presentacion, categoria1, categoria2, categoria3, CAST(0 AS INTEGER) AS tipoError
FROM named WHERE categoria1 IS NOT NULL"""
NORMALISE_PACK_SIZES = f"""
SELECT presentacion, {_pack('presentacion')} AS normalised FROM (SELECT DISTINCT presentacion FROM product_feed)"""
DERIVE_EAN = """
SELECT id, CASE WHEN length(id) = 13 THEN id ELSE string_split(id, '-')[3] END AS codigoEAN
FROM (SELECT DISTINCT id FROM product_feed)"""

BUILD_STORE_TABLES = _with(STORE_CTES) + "SELECT * FROM sucursal"
STORE_BANNER_TABLE = _with(STORE_CTES) + "SELECT * FROM comercio_bandera"
STORE_TYPE_TABLE = _with(STORE_CTES) + "SELECT * FROM tipo_sucursal"
PROVINCE_TABLE = _with(STORE_CTES) + "SELECT * FROM provincia"
LOCALITY_TABLE = _with(STORE_CTES) + "SELECT * FROM localidad"
STORE_CHAINS = """
SELECT id AS sucursalId, CASE WHEN regexp_full_match(id, '[0-9]+-[0-9]+-[0-9]+')
       THEN regexp_extract(id, '^([0-9]+-[0-9]+)-', 1) END AS chain
FROM store_feed"""

COMBINE_WEEKS = _with(WEEK_CTES) + """
SELECT file_name, sheet, line_no, precio, producto_id, sucursal_id, semanaId FROM weeks"""

REPAIR_PRICE_KEYS = f"""
SELECT file_name, sheet, line_no, received_at, {_repair('producto_id')} AS producto_id,
       CASE WHEN sucursal_id LIKE '%00:00:00%' THEN 'Sin dato' ELSE sucursal_id END AS sucursal_id
FROM price_rows"""

NUMBER_PRICE_ROWS = """
SELECT file_name, sheet, line_no, received_at,
       row_number() OVER (ORDER BY received_at, file_name, sheet NULLS FIRST, line_no) AS precioId
FROM price_rows WHERE producto_id IS NOT NULL AND sucursal_id IS NOT NULL"""

ROWS_WITH_NULL_KEYS = """
SELECT file_name, sheet, line_no, precio, producto_id, sucursal_id, received_at FROM price_rows
WHERE precio IS NULL OR producto_id IS NULL OR sucursal_id IS NULL"""

DROP_ROWS_MISSING_BOTH_KEYS = """
SELECT file_name, sheet, line_no, precio, producto_id, sucursal_id, received_at FROM price_rows
WHERE producto_id IS NOT NULL OR sucursal_id IS NOT NULL"""

BAD_LENGTH_PRODUCT_CODES = """
SELECT producto_id, CAST(length(producto_id) AS INTEGER) AS length, count(*) AS rows FROM price_rows
WHERE length(producto_id) IS DISTINCT FROM 13 GROUP BY producto_id"""

FIRST_PRICE_ROWS = """
SELECT file_name, sheet, line_no, precio, producto_id, sucursal_id, received_at FROM price_rows
ORDER BY received_at, file_name, sheet NULLS FIRST, line_no LIMIT 5"""

DISTINCT_STORE_IDS = """
SELECT sucursal_id, row_number() OVER (ORDER BY m) AS first_seen
FROM (SELECT sucursal_id, min(k) AS m
      FROM (SELECT *, row_number() OVER (ORDER BY received_at, file_name, sheet NULLS FIRST, line_no) AS k FROM price_rows)
      GROUP BY sucursal_id)"""

DISTINCT_VALUE_COUNTS = _with(WEEK_CTES) + """
SELECT semanaId, col AS "column", count(DISTINCT coalesce(v, chr(1) || 'null')) AS "distinct"
FROM (SELECT semanaId, 'precio' AS col, precio AS v FROM weeks
      UNION ALL SELECT semanaId, 'producto_id', producto_id FROM weeks
      UNION ALL SELECT semanaId, 'sucursal_id', sucursal_id FROM weeks)
GROUP BY ALL"""

NULL_PERCENTAGE_BY_WEEK = _with(WEEK_CTES) + """
SELECT semanaId, col AS "column", round_even(100.0 * count(*) FILTER (WHERE v IS NULL) / count(*), 2) AS null_pct
FROM (SELECT semanaId, 'precio' AS col, precio AS v FROM weeks
      UNION ALL SELECT semanaId, 'producto_id', producto_id FROM weeks
      UNION ALL SELECT semanaId, 'sucursal_id', sucursal_id FROM weeks)
GROUP BY ALL"""

PRICE_MODE_BY_WEEK = _with(WEEK_CTES) + """
SELECT semanaId, arg_min(p, (-n, p)) AS mode_precio, max(n) AS freq
FROM (SELECT semanaId, CAST(precio AS DOUBLE) AS p, count(*) AS n FROM weeks
      WHERE coalesce(precio, '') <> '' GROUP BY ALL)
GROUP BY semanaId"""

DESCRIBE_PRICES_BY_WEEK = _with(WEEK_CTES) + """
SELECT semanaId, count(p) AS count, avg(p) AS mean, stddev_samp(p) AS std, min(p) AS min,
       quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3, max(p) AS max
FROM (SELECT semanaId, CAST(precio AS DOUBLE) AS p FROM weeks WHERE coalesce(precio, '') <> '')
GROUP BY semanaId"""

FLOAT_LIKE_CODE_COUNTS = _with(WEEK_CTES) + """
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE producto_id LIKE '%.0%') AS float_codes,
       count(*) FILTER (WHERE sucursal_id IS NULL OR sucursal_id LIKE '%00:00:00%') AS date_like_stores
FROM weeks GROUP BY file_name"""

QUARANTINE_MISSING_KEYS = _with(WEEK_CTES) + """
SELECT file_name, sheet, line_no, semanaId, precio, producto_id, sucursal_id, CAST(0 AS INTEGER) AS tipoError
FROM weeks WHERE producto_id IS NULL OR sucursal_id IS NULL"""

IMPUTE_PRICE_WEEK_MODE = _with(WEEK_CTES) + """
, modes AS (
  SELECT semanaId, arg_min(p, (-n, p)) AS mode_precio
  FROM (SELECT semanaId, CAST(precio AS DOUBLE) AS p, count(*) AS n FROM weeks
        WHERE coalesce(precio, '') <> '' GROUP BY ALL)
  GROUP BY semanaId)
SELECT w.file_name, w.sheet, w.line_no, w.semanaId,
       CASE WHEN coalesce(w.precio, '') = '' THEN m.mode_precio ELSE CAST(w.precio AS DOUBLE) END AS precio_filled,
       coalesce(w.precio, '') = '' AS imputed
FROM weeks w LEFT JOIN modes m ON w.semanaId = m.semanaId"""

IMPUTE_PRICE_BY_PRODUCT = _with(WEEK_CTES) + f"""
, keyed AS (SELECT *, {_repair('producto_id')} AS k FROM weeks),
modes AS (
  SELECT semanaId, arg_min(p, (-n, p)) AS mode_precio
  FROM (SELECT semanaId, CAST(precio AS DOUBLE) AS p, count(*) AS n FROM weeks
        WHERE coalesce(precio, '') <> '' GROUP BY ALL)
  GROUP BY semanaId),
pmodes AS (
  SELECT semanaId, k, arg_min(p, (-n, p)) AS pm
  FROM (SELECT semanaId, k, CAST(precio AS DOUBLE) AS p, count(*) AS n FROM keyed
        WHERE coalesce(precio, '') <> '' AND k IS NOT NULL GROUP BY ALL)
  GROUP BY ALL)
SELECT w.file_name, w.sheet, w.line_no, w.semanaId,
       CASE WHEN coalesce(w.precio, '') <> '' THEN CAST(w.precio AS DOUBLE) ELSE coalesce(pm.pm, m.mode_precio) END
         AS precio_filled,
       CASE WHEN coalesce(w.precio, '') <> '' THEN 'given' WHEN pm.pm IS NOT NULL THEN 'product'
            WHEN m.mode_precio IS NOT NULL THEN 'week' END AS source
FROM keyed w LEFT JOIN pmodes pm ON w.semanaId = pm.semanaId AND w.k = pm.k
LEFT JOIN modes m ON w.semanaId = m.semanaId"""

MULTI_TOKEN_STORE_IDS = f"""
SELECT sucursal_id, count(*) AS rows FROM price_rows
WHERE regexp_matches(sucursal_id, '[^{_WS[1:-1]}]{_WS}+[^{_WS[1:-1]}]') GROUP BY sucursal_id"""

FILE_WEEK_AND_FORMAT = """
SELECT file_name, split_part(split_part(file_name, '_', 3), '.', 1) AS week,
       CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END AS format
FROM (SELECT DISTINCT file_name FROM file_arrivals)"""

PRICE_ROWS_PER_STORE = """
SELECT s.id AS sucursalId, count(p.sucursal_id) AS rows,
       count(DISTINCT split_part(split_part(p.file_name, '_', 3), '.', 1)) AS weeks
FROM store_feed s LEFT JOIN price_rows p ON p.sucursal_id = s.id GROUP BY s.id"""

TABLE_SHAPE_BY_FILE = _with(WEEK_CTES) + """
SELECT file_name, sheet, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM weeks GROUP BY ALL
UNION ALL
SELECT DISTINCT file_name, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), CAST(3 AS INTEGER) FROM file_arrivals
WHERE file_name NOT IN (SELECT file_name FROM price_rows)"""

SHEET_WEEKS = """
SELECT file_name, sheet,
       list_filter(list_filter(regexp_extract_all(sheet, '[0-9]+'), lambda x: length(x) = 8),
                   lambda x: list_contains(list_filter(regexp_extract_all(file_name, '[0-9]+'), lambda y: length(y) = 8), x))[1]
         AS week
FROM (SELECT DISTINCT file_name, unnest(sheets) AS sheet FROM file_arrivals)"""

LATE_FILE_REPORT = """
SELECT file_name, received_at, week,
       CAST(floor((epoch(received_at) - epoch(CAST(week AS TIMESTAMP))) / 86400) AS INTEGER) AS lag_days,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY received_at) AS INTEGER) AS delivery,
       floor((epoch(received_at) - epoch(CAST(week AS TIMESTAMP))) / 86400) > 7 AS late
FROM (SELECT *, strptime(list_filter(regexp_extract_all(file_name, '[0-9]+'), lambda x: length(x) = 8)[-1], '%Y%m%d')::DATE AS week
      FROM file_arrivals)"""

DESCRIBE_TEXT_COLUMNS = """
WITH long AS (
  SELECT 'id' AS c, 1 AS pos, id AS v FROM store_feed
  UNION ALL SELECT 'banderaDescripcion', 2, banderaDescripcion FROM store_feed
  UNION ALL SELECT 'comercioRazonSocial', 3, comercioRazonSocial FROM store_feed
  UNION ALL SELECT 'provincia', 4, provincia FROM store_feed
  UNION ALL SELECT 'localidad', 5, localidad FROM store_feed
  UNION ALL SELECT 'direccion', 6, direccion FROM store_feed
  UNION ALL SELECT 'sucursalNombre', 7, sucursalNombre FROM store_feed
  UNION ALL SELECT 'sucursalTipo', 8, sucursalTipo FROM store_feed),
counted AS (SELECT c, pos, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL)
SELECT names.c AS "column", coalesce(sum(n), 0)::BIGINT AS count, count(v)::BIGINT AS "unique",
       arg_min(v, (-n, v)) AS top, max(n) AS freq
FROM (SELECT DISTINCT c, pos FROM long) names LEFT JOIN counted USING (c, pos)
GROUP BY names.c"""

COLUMN_PROFILE = """
SELECT * FROM (VALUES
  (1, 'file_name', 'string', (SELECT count(file_name) FROM price_rows)),
  (2, 'sheet', 'string', (SELECT count(sheet) FROM price_rows)),
  (3, 'line_no', 'int', (SELECT count(line_no) FROM price_rows)),
  (4, 'precio', 'string', (SELECT count(precio) FROM price_rows)),
  (5, 'producto_id', 'string', (SELECT count(producto_id) FROM price_rows)),
  (6, 'sucursal_id', 'string', (SELECT count(sucursal_id) FROM price_rows)),
  (7, 'received_at', 'timestamp', (SELECT count(received_at) FROM price_rows))
) AS t(position, "column", type, non_null)"""

CROSSWALK_AUDIT = _with(PRODUCT_CTES) + "SELECT * FROM crosswalk WHERE productoId IS NULL OR antiguoId IS NULL"

PRODUCT_IDENTITY_GROUPS = (
    "WITH RECURSIVE "
    + PRODUCT_CTES.strip()
    + """,
member AS (
  SELECT productoId, 'e' || codigoEAN AS k FROM producto WHERE codigoEAN IS NOT NULL
  UNION ALL
  SELECT productoId, 'd' || to_json({'n': nombre, 'p': presentacion, 'm': marcaId}) FROM producto
  WHERE nombre IS NOT NULL AND presentacion IS NOT NULL AND marcaId IS NOT NULL),
edge AS (SELECT DISTINCT a.productoId AS src, b.productoId AS dst FROM member a JOIN member b ON a.k = b.k),
reach(src, dst) AS (
  SELECT productoId, productoId FROM producto
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edge e ON r.dst = e.src)
SELECT src AS productoId, min(dst) AS groupId FROM reach GROUP BY src"""
)

WAREHOUSE = _with(PRODUCT_CTES, STORE_CTES, WEEK_CTES, _load_ctes("20210104", True))

_PK = (("sucursal", "sucursalId"), ("tipo_sucursal", "tipoSucursalId"), ("localidad", "localidadId"),
       ("provincia", "provinciaId"), ("comercio_bandera", "comercioBanderaId"), ("marca", "marcaId"),
       ("producto", "productoId"), ("facts", "precioId"))
PRIMARY_KEY_AUDIT = WAREHOUSE + "\nUNION ALL\n".join(
    f"SELECT '{'precios' if t == 'facts' else t}' AS \"table\", CAST({k} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in _PK
)

_FK = (("sucursal", "comercioBanderaId", "comercio_bandera", "comercioBanderaId"),
       ("sucursal", "tipoSucursalId", "tipo_sucursal", "tipoSucursalId"),
       ("sucursal", "localidadId", "localidad", "localidadId"),
       ("localidad", "provinciaId", "provincia", "provinciaId"),
       ("producto", "marcaId", "marca", "marcaId"),
       ("facts", "productoId", "producto", "productoId"),
       ("facts", "sucursalId", "sucursal", "sucursalId"))
FOREIGN_KEY_AUDIT = WAREHOUSE + "\nUNION ALL\n".join(
    f"SELECT '{'precios' if c == 'facts' else c}.{col}' AS link, CAST({col} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, key in _FK
)
BLOCKED_DIMENSION_CHANGES = WAREHOUSE + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{p}' AS parent, CAST({key} AS BIGINT) AS id FROM {p} "
    f"WHERE {key} IN (SELECT {col} FROM {c} WHERE {col} IS NOT NULL)"
    for c, col, p, key in _FK[:6]
)
APPEND_FACTS_AND_REJECTS = BUILD_PRICE_FACTS

EXPORT_TABLES_CSV = _with(
    PRODUCT_CTES, STORE_CTES, WEEK_CTES, _load_ctes("20210104", True, "semanaId = '20210104'")
) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows FROM {t}"
    for name, t in (("sucursal_nuevo", "sucursal"), ("sucursal_localidad", "localidad"),
                    ("sucursal_provincia", "provincia"), ("sucursal_bandera", "comercio_bandera"),
                    ("sucursal_tipo", "tipo_sucursal"), ("producto", "producto"), ("producto_marca", "marca"),
                    ("producto_auxiliar", "crosswalk"), ("producto_error", "named WHERE categoria1 IS NOT NULL"),
                    ("precios_0104", "facts"))
)

# Query name -> reference SQL.
BY_QUERY = {
    "price_history": PRICE_HISTORY,
    "price_change_by_chain": PRICE_CHANGE_BY_CHAIN,
    "cheapest_nearby_store": CHEAPEST_NEARBY_STORE,
    "store_average_price": STORE_AVERAGE_PRICE,
    "store_average_from_raw": STORE_AVERAGE_FROM_RAW,
    "chain_average_price": CHAIN_AVERAGE_PRICE,
    "brand_average_price": BRAND_AVERAGE_PRICE,
    "province_average_price": PROVINCE_AVERAGE_PRICE,
    "weekly_store_coverage": WEEKLY_STORE_COVERAGE,
    "product_price_spread_by_week": PRODUCT_PRICE_SPREAD_BY_WEEK,
    "week_over_week_price_change": WEEK_OVER_WEEK_PRICE_CHANGE,
    "unknown_product_codes": UNKNOWN_PRODUCT_CODES,
    "next_price_id": NEXT_PRICE_ID,
    "last_price_id_literal": LAST_PRICE_ID_LITERAL,
    "reject_summary_by_file": REJECT_SUMMARY_BY_FILE,
    "brand_table": BRAND_TABLE,
    "product_crosswalk": PRODUCT_CROSSWALK,
    "clean_product_rows": CLEAN_PRODUCT_ROWS,
    "product_error_rows": PRODUCT_ERROR_ROWS,
    "normalise_pack_sizes": NORMALISE_PACK_SIZES,
    "derive_ean": DERIVE_EAN,
    "crosswalk_audit": CROSSWALK_AUDIT,
    "store_banner_table": STORE_BANNER_TABLE,
    "store_type_table": STORE_TYPE_TABLE,
    "province_table": PROVINCE_TABLE,
    "locality_table": LOCALITY_TABLE,
    "store_chains": STORE_CHAINS,
    "combine_weeks": COMBINE_WEEKS,
    "repair_price_keys": REPAIR_PRICE_KEYS,
    "number_price_rows": NUMBER_PRICE_ROWS,
    "rows_with_null_keys": ROWS_WITH_NULL_KEYS,
    "drop_rows_missing_both_keys": DROP_ROWS_MISSING_BOTH_KEYS,
    "bad_length_product_codes": BAD_LENGTH_PRODUCT_CODES,
    "first_price_rows": FIRST_PRICE_ROWS,
    "distinct_store_ids": DISTINCT_STORE_IDS,
    "distinct_value_counts": DISTINCT_VALUE_COUNTS,
    "null_percentage_by_week": NULL_PERCENTAGE_BY_WEEK,
    "price_mode_by_week": PRICE_MODE_BY_WEEK,
    "describe_prices_by_week": DESCRIBE_PRICES_BY_WEEK,
    "float_like_code_counts": FLOAT_LIKE_CODE_COUNTS,
    "quarantine_missing_keys": QUARANTINE_MISSING_KEYS,
    "impute_price_week_mode": IMPUTE_PRICE_WEEK_MODE,
    "impute_price_by_product": IMPUTE_PRICE_BY_PRODUCT,
    "multi_token_store_ids": MULTI_TOKEN_STORE_IDS,
    "file_week_and_format": FILE_WEEK_AND_FORMAT,
    "price_rows_per_store": PRICE_ROWS_PER_STORE,
    "table_shape_by_file": TABLE_SHAPE_BY_FILE,
    "sheet_weeks": SHEET_WEEKS,
    "late_file_report": LATE_FILE_REPORT,
    "describe_text_columns": DESCRIBE_TEXT_COLUMNS,
    "column_profile": COLUMN_PROFILE,
    "product_identity_groups": PRODUCT_IDENTITY_GROUPS,
}
