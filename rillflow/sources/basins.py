"""Basin GeoJSON documents to feature rows and a per-level basin catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import bbox, coords_to_geom, vertex_count

_GEOMETRY = "struct<type:string,coordinates:string>"
_FEATURE = f"struct<type:string,properties:map<string,string>,geometry:{_GEOMETRY}>"
_DOC = f"struct<type:string,properties:map<string,string>,geometry:{_GEOMETRY},features:array<{_FEATURE}>>"
_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"

# Single values may be as long as Spark's strings; by default the reader gives up at 20 million characters.
_STRICT = {"allowSingleQuotes": "false", "maxStringLen": str(2 ** 31 - 1)}

PATH_PATTERN = r"^lv(\d+)/([^/]+)\.geojson$"


def latest_bodies(files: DataFrame) -> DataFrame:
    """One row per path: the body of the latest ``modified_at``.

    Exact repeats collapse; ties on time go to the largest body text, so the
    pick is deterministic.
    """
    return files.groupBy("path").agg(
        F.max_by(F.struct("body", "modified_at"), F.struct("modified_at", "body")).alias("r")
    ).select("path", "r.body", "r.modified_at")


def _parse(body):
    """The document's fields; NULL unless the whole body is valid JSON, however long it is."""
    doc = F.from_json(body, f"{_DOC[:-1]},_corrupt_record:string>", _STRICT)
    return F.when(doc["_corrupt_record"].isNull(), doc)


def _geom(geometry):
    gtype = geometry["type"]
    coords = geometry["coordinates"]
    multi = F.from_json(coords, _MULTI)
    single = F.from_json(coords, _POLYGON)
    return (
        F.when(gtype == "MultiPolygon", coords_to_geom(multi))
        .when(gtype == "Polygon", coords_to_geom(F.array(single)))
    )


def _features(doc):
    """The features of a parsed document as an array (a bare Feature is a list of one)."""
    bare = F.array(F.struct(doc["type"].alias("type"), doc["properties"].alias("properties"),
                            doc["geometry"].alias("geometry")))
    return F.when(doc["type"] == "FeatureCollection", doc["features"]).when(doc["type"] == "Feature", bare)


def read_features(files: DataFrame) -> DataFrame:
    """One row per (path, feature_no) with a Polygon or MultiPolygon geometry.

    Columns: path, feature_no, geometry_type, geom, bbox, properties.
    """
    docs = latest_bodies(files).select("path", _parse(F.col("body")).alias("doc"))
    feats = docs.select("path", F.posexplode(_features(F.col("doc"))).alias("feature_no", "f"))
    g = feats.select(
        "path",
        F.col("feature_no").cast("int").alias("feature_no"),
        F.col("f.geometry.type").alias("geometry_type"),
        _geom(F.col("f.geometry")).alias("geom"),
        F.col("f.properties").alias("properties"),
    ).where(F.col("geom").isNotNull() & (F.size(F.flatten(F.flatten("geom"))) > 0))
    return g.withColumn("bbox", bbox(F.col("geom")))


def catalog_with_rejects(files: DataFrame) -> DataFrame:
    """Every latest basin file with either its parsed basin or a reject reason.

    Columns: path, level, basin_id, geom, bbox, n_vertices, properties, reason
    (NULL when accepted).
    """
    latest = latest_bodies(files)
    doc = _parse(F.col("body"))
    parsed = latest.select(
        "path",
        F.regexp_extract("path", PATH_PATTERN, 1).alias("lv"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("basin_id"),
        doc.alias("doc"),
    )
    first = F.get(_features(F.col("doc")), F.lit(0))
    g = _geom(first["geometry"])
    out = parsed.select(
        "path",
        F.when(F.col("lv") != "", F.col("lv").cast("int")).alias("level"),
        F.when(F.col("basin_id") != "", F.col("basin_id")).alias("basin_id"),
        g.alias("geom"),
        first["properties"].alias("properties"),
        F.col("doc.type").alias("doc_type"),
        first["geometry"]["type"].alias("gtype"),
    )
    reason = (
        F.when(F.col("level").isNull(), F.lit("path is not lv<level>/<basin_id>.geojson"))
        .when(F.col("doc_type").isNull(), F.lit("body is not valid GeoJSON"))
        .when(~F.col("doc_type").isin("Feature", "FeatureCollection"), F.lit("not a Feature or FeatureCollection"))
        .when(F.col("gtype").isNull() | ~F.col("gtype").isin("Polygon", "MultiPolygon"),
              F.lit("geometry is not Polygon or MultiPolygon"))
        .when(F.col("geom").isNull() | (F.size(F.flatten(F.flatten("geom"))) == 0), F.lit("unreadable coordinates"))
    )
    return out.withColumn("reason", reason).select(
        "path", "level", "basin_id", "geom",
        F.when(F.col("reason").isNull(), bbox(F.col("geom"))).alias("bbox"),
        F.when(F.col("reason").isNull(), vertex_count(F.col("geom"))).cast("int").alias("n_vertices"),
        "properties", "reason",
    )


def basin_catalog(files: DataFrame, level: int | None = None) -> DataFrame:
    """Accepted basins: one row per (level, basin_id).

    Columns: level, basin_id, geom, bbox, n_vertices, properties.  With
    ``level`` the paths are filtered before any JSON is parsed.
    """
    if level is not None:
        files = files.where(F.col("path").startswith(f"lv{int(level)}/"))
    c = catalog_with_rejects(files).where(F.col("reason").isNull())
    # Two paths naming the same basin: keep the lexically last path.
    return c.groupBy("level", "basin_id").agg(
        F.max_by(F.struct("geom", "bbox", "n_vertices", "properties"), F.col("path")).alias("b")
    ).select("level", "basin_id", "b.geom", "b.bbox", "b.n_vertices", "b.properties")


def write_catalog(files: DataFrame, path: str, rejects_path: str) -> None:
    """Persist the catalog partitioned by level and the rejected files with reasons.

    Overwriting with dynamic partition mode makes a reload of unchanged files
    produce the same catalog.
    """
    allrows = catalog_with_rejects(files)
    basin_catalog(files).repartition("level").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("level").parquet(path)
    allrows.where(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(rejects_path)


_PROPS_DOC = ("struct<type:string,properties:map<string,variant>,"
              "features:array<struct<properties:map<string,variant>>>>")


def basin_properties(files: DataFrame, level: int | None = None) -> DataFrame:
    """Feature properties of each accepted basin with their JSON types kept.

    Columns: level, basin_id, props (map<string,variant>).
    """
    if level is not None:
        files = files.where(F.col("path").startswith(f"lv{int(level)}/"))
    latest = latest_bodies(files)
    d = F.from_json(F.col("body"), _PROPS_DOC, _STRICT)
    props = F.when(d["type"] == "FeatureCollection", F.get(d["features"], F.lit(0))["properties"]).otherwise(d["properties"])
    p = latest.select(
        "path",
        F.regexp_extract("path", PATH_PATTERN, 1).cast("int").alias("level"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("basin_id"),
        props.alias("props"),
    )
    return p.groupBy("level", "basin_id").agg(F.max_by("props", "path").alias("props"))
