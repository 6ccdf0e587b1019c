"""Tables with columns in another order give the records of the usual one; the pages are made up for the test."""

import itertools

import pytest

from labourlake.functions.column_order import HEADS, move_cells, usual_order
from labourlake.functions.html_table import parse_listing
from labourlake.jobs.extraction import repaired_fields

NESTED = "<td>A<table><tr>" + "".join(f"<td>{i}</td>" for i in range(7)) + "</tr></table>B</td>"
ROWS = [
    ['<td><a href="/x?a=1&amp;b=2">1/2</a></td>', "<td></td>", "<td>01/01/2024</td>", "<td>02", "<td>03</td>\n", "<td>04 <!-- </td> -->", "<td>X <br> Y &amp; Z</td>"],
    [NESTED, "<TD>b</TD>", "<td>c", NESTED, "<td>e</td>", "<td>f", "<td>g"],
    [f"<td>{i}</td>" for i in range(8)],
    ["<td>mensagem</td>"],
]


def page(order, end="</tr>"):
    rows = [[f"<th>{head}</th>" for head in HEADS], *ROWS]
    placed = ["".join(row[i] for i in order) if len(row) == 7 else "".join(row) for row in rows]
    return "<p>é\n<table><tr><td>menu</table>\n<table class='table table-striped'>" + "".join(f"\n<tr>{row}{end}" for row in placed) + "</table></p>"


@pytest.mark.parametrize("end", ["</tr>", ""])
def test_every_order_is_repaired(end):
    usual = page(range(7), end)
    for order in itertools.islice(itertools.permutations(range(7)), 0, None, 97):
        assert parse_listing(move_cells(page(order, end), "table-striped", usual_order)) == parse_listing(usual)


def test_other_tables_stay():
    for html in ("", "<p>manutenção", "<table></table>", "<table><tr><td>1<td>2</table>", page(range(7)), page([1, 0, 2, 3, 4, 5, 6]).replace("Fim", "Id")):
        assert move_cells(html, "table-striped", usual_order) == html


def test_records_of_moved_columns(spark):
    pages = [(1, "SP", "1", 1, page([6, 5, 4, 3, 2, 1, 0])), (1, "SP", "1", 2, None), (1, "SP", "1", 3, "")]
    table = spark.createDataFrame(pages, "run_id long, uf string, tipo_codigo string, pagina int, html string")
    first = repaired_fields(table).orderBy("pagina", "row_idx").first()
    assert tuple(first)[4:] == (1, "1/2", "01/01/2024", "02", "03", "04", "XY & Z", "/x?a=1&b=2")
    assert repaired_fields(table.limit(0)).isEmpty()
