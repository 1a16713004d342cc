"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the same result as the job of that name,
written independently over the landed tables (as views named after them).
The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _fragments() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted((HERE / "fragments").glob("*.sql"))}


def reference_queries() -> dict[str, str]:
    """Job name -> SQL text for every ``.sql`` file in this folder.

    ``{name}`` placeholders are replaced by the shared CTEs in
    ``fragments/<name>.sql``; ``{job:<name>}`` placeholders by the finished
    SQL of another job, for use as a subquery.
    """
    frags = _fragments()
    raw = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    out: dict[str, str] = {}

    def expand(name: str) -> str:
        if name not in out:
            text = raw[name]
            for frag_name, frag in frags.items():
                text = text.replace("{" + frag_name + "}", frag)
            for other in raw:
                key = "{job:" + other + "}"
                if key in text:
                    text = text.replace(key, expand(other))
            out[name] = text
        return out[name]

    for name in raw:
        expand(name)
    return dict(sorted(out.items()))
