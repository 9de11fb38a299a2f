"""SQL query composition with common table expressions (CTEs)."""


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap `query` in a WITH clause that defines each keyword argument as a materialized CTE."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({query})"
