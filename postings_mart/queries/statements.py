"""DuckDB SQL reference implementations of the queries, run against views named after the input tables.

The statements prioritize readability over scalability and share no code with the Spark jobs.
"""

import re
from html.entities import html5
from importlib.resources import files


def _html_entities() -> str:
    serialized = " ".join(
        f"{name}={'+'.join(str(ord(c)) for c in characters)}"
        for name, characters in html5.items()
    )
    return f"""
        SELECT split_part(entity, '=', 1) AS name,
               array_to_string([chr(code::INT) FOR code IN string_split(split_part(entity, '=', 2), '+')], '')
                   AS characters
        FROM (SELECT unnest(string_split('{serialized}', ' ')) AS entity)
    """


def statement(name: str) -> str:
    """Load `sql/<name>.sql`, recursively replacing each `{{other}}` with that statement in parentheses."""
    if name == "html_entities":
        return _html_entities()
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
