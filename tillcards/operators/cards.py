"""Render scorecard rows as HTML cards, using one string expression evaluated on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from html import escape
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, stack

from tillcards.functions.display import escape_html
from tillcards.operators.card_layouts import EMPLOYEE, CardLayout, Metric
from tillcards.operators.picking import last_per_key
from tillcards.periods import PERIOD_SUFFIXES

PERIOD_HEADINGS = ("Day", "Month to date", "Last month to date")

# Metrics stored alongside the HTML when present in the scorecard.
SUMMARY_COLUMNS = ("amount", "amount_mtd", "daytargetmultiplier_mtd", "otctarget_mtd")

STYLE = (
    "body{font:15px/1.4 system-ui,sans-serif;color:#1c2430;max-width:44rem;margin:auto;padding:1em}"
    "dl{display:grid;grid-template-columns:max-content auto;gap:.2em 1em}"
    "dt{color:#566173}dd{margin:0;font-weight:600;overflow-wrap:anywhere}"
    "table{border-spacing:0;inline-size:100%;font-variant-numeric:tabular-nums}"
    "th,td{padding:.3em .6em;text-align:end;border-block-end:1px solid #dde2ea}"
    "th[scope=row]{text-align:start;font-weight:400}"
    "th[scope=rowgroup]{text-align:start;background:#eef1f6}"
)


def with_card_keys(scorecard_df: DataFrame, layout: CardLayout) -> DataFrame:
    """Add the layout's `kind` and `card_key` to each scorecard row."""
    return scorecard_df.withColumns(
        {"kind": lit(layout.kind), "card_key": layout.key()}
    )


def deduplicate_card_rows(scorecard_df: DataFrame, layout: CardLayout) -> DataFrame:
    """Keep the highest-precedence scorecard row for each card key."""
    return last_per_key(
        with_card_keys(scorecard_df, layout), ["card_key"], layout.precedence
    )


def format_metrics(metrics: Iterable[Metric]) -> dict[str, Column]:
    """Return a formatted column for each metric and period, keyed by scorecard column name."""
    return {
        metric.name + suffix: _format_cell(metric, suffix)
        for metric in metrics
        for suffix in PERIOD_SUFFIXES.values()
    }


def build_card_cells(scorecard_df: DataFrame, layout: CardLayout) -> DataFrame:
    """Unpivot to one row per card and metric, with a text column per period, for any renderer."""
    cells = [
        cell
        for metric in layout.metrics
        for cell in (lit(metric.name), *format_metrics([metric]).values())
    ]
    text_cols = [f"{period}_text" for period in PERIOD_SUFFIXES]
    stack_expr = stack(lit(len(layout.metrics)), *cells).alias("metric", *text_cols)
    return (
        deduplicate_card_rows(scorecard_df, layout)
        .select("card_key", stack_expr)
        .fillna("", text_cols)
    )


def render_cards(scorecard_df: DataFrame, layout: CardLayout) -> DataFrame:
    """Render one HTML document per card key, alongside its date, names and summary metrics."""
    df = deduplicate_card_rows(scorecard_df, layout).withColumn(
        "date_text", layout.date_text("report_date")
    )
    summary_cols = [name for name in SUMMARY_COLUMNS if name in scorecard_df.columns]
    output_cols = ["store", "date_text", *layout.details, "report_date", *summary_cols]
    return df.select(
        "kind",
        "card_key",
        *output_cols,
        _concat_parts(_iter_html_parts(layout)).alias("html"),
    )


def extract_card_date(html_col: str) -> Column:
    """Extract the date from the first header entry of a rendered card."""
    return regexp_extract(html_col, "<dd>([^<]*)</dd>", 1)


def deduplicate_cards(cards_df: DataFrame) -> DataFrame:
    """Deduplicate cards by key, preferring employee cards over store cards."""
    return last_per_key(cards_df, ["card_key"], [col("kind") == EMPLOYEE, "store"])


@cache
def _format_cell(metric: Metric, suffix: str) -> Column:
    return metric.text(metric.name + suffix)


def _iter_html_parts(layout: CardLayout) -> Iterator[str | Column]:
    """Yield a card's static markup and dynamic column expressions in document order."""
    title = escape(layout.title)
    yield '<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n'
    yield '<meta name="viewport" content="width=device-width">\n'
    yield f"<title>{title}</title>\n<style>{STYLE}</style>\n</head>\n"
    yield f"<body>\n<h1>{title}</h1>\n<dl>\n"
    for label, column in layout.header.items():
        yield from (f"<dt>{escape(label)}</dt><dd>", escape_html(column), "</dd>\n")
    yield "</dl>\n<table>\n<thead><tr>"
    yield from (f'<th scope="col">{heading}</th>' for heading in ("", *PERIOD_HEADINGS))
    yield "</tr></thead>\n"
    for section, metrics in layout.sections.items():
        yield f'<tbody>\n<tr><th scope="rowgroup" colspan="4">{escape(section)}</th></tr>\n'
        for metric in metrics:
            yield f'<tr id="{metric.name}"><th scope="row">{escape(metric.label)}</th>'
            for text in format_metrics([metric]).values():
                yield from ("<td>", text, "</td>")
            yield "</tr>\n"
        yield "</tbody>\n"
    yield "</table>\n</body>\n</html>\n"


def _concat_parts(parts: Iterable[str | Column]) -> Column:
    """Concatenate the parts. `concat_ws` skips nulls, so missing values render as empty."""
    columns: list[Column] = []
    for is_markup, group in groupby(parts, key=lambda part: isinstance(part, str)):
        columns.extend([lit("".join(group))] if is_markup else group)
    return concat_ws("", *columns)
