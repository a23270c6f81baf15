"""Reference DuckDB SQL for validating the results of selected corpus queries."""

from importlib.resources import files


def load_sql_definition(query_name: str) -> str:
    """Return the full reference SQL over ``documents`` for a query in :mod:`tillhouse.llm.queries`."""
    words_cte, query_sql = (
        (files("tillhouse.llm") / "sql" / f"{file_stem}.sql").read_text(
            encoding="utf-8"
        )
        for file_stem in ("document_words", query_name)
    )
    return f"WITH document_words AS (\n{words_cte})\nSELECT * FROM (\n{query_sql})"
