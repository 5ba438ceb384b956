"""Helpers for building small test inputs."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.graph.model import Graph, build_graph
from tallymill.sources.access_log import parse_requests
from tallymill.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime(2022, 7, 1)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def make_lines_df(lines: Iterable[str]) -> DataFrame:
    return make_df(enumerate(lines, start=1), "line_id bigint, line string")


def timestamp_at(seconds: int) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_log_line(
    host: str, ts: datetime, url: str = "/", status: int = 200, offset: str = "+0000"
) -> str:
    return (
        f'{host} - - [{ts:%d/%b/%Y:%H:%M:%S} {offset}] "GET {url} HTTP/1.1" {status} 10'
    )


def make_requests_df(lines: Iterable[str]) -> DataFrame:
    return parse_requests(make_lines_df(lines))


def make_graph(vertex_ids: Iterable[str | None], edges: Iterable[tuple]) -> Graph:
    vertices = make_df(
        [(vertex, f"v{vertex}") for vertex in vertex_ids], SCHEMAS["graph_vertices"]
    )
    return build_graph(vertices, make_df(edges, SCHEMAS["graph_edges"]))


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files, ordered by file path and then by line number."""
    part_files = sorted(folder.rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]
