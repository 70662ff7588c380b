"""Registry of the library's queries and their reference models, with a helper to run queries concurrently."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module

import duckdb

from strandloom.queries import (
    annotation,
    assemblies,
    cohort,
    coverage,
    graph,
    samples,
    sql,
    transcripts,
    variants,
)
from strandloom.sources.tables import TABLE_SCHEMAS

QUERIES = {
    name: function
    for module in (
        assemblies,
        variants,
        transcripts,
        annotation,
        graph,
        coverage,
        cohort,
        samples,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_model_module(name):
    """Return the module containing a query's reference model. Its name mirrors that of the query's module."""
    return import_module(
        QUERIES[name].__module__.replace("strandloom.queries", "tests.models")
    )


def run_sql_query(name, folder):
    """Run a query's SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql.build_query_sql(name)).to_arrow_table()


@contextmanager
def running(request, spark, folder, queries=QUERIES):
    """Submit the queries used by a module's selected tests and yield their Arrow table futures, keyed by name.

    Queries run concurrently because planning dominates their runtime on small tables.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    query_names = {item.callspec.params.get("name") for item in selected_tests}
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            name: pool.submit(lambda query=query: query(spark, str(folder)).toArrow())
            for name, query in queries.items()
            if name in query_names
        }
    finally:
        pool.shutdown(cancel_futures=True)
