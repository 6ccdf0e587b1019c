"""The listing parser on hand-written pages and on rendered random tables."""

import html as htmlmod

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from labourlake.functions.html_table import listing_udf, parse_listing


def rows_of(page):
    return parse_listing(page)["rows"]


def test_class_table_wins_over_earlier_plain_table():
    page = (
        "<table><tr><td>layout</td></tr></table>"
        '<table class="table table-striped"><tr><th>h</th></tr><tr><td>x</td></tr></table>'
    )
    out = parse_listing(page)
    assert out["matched_by"] == "class"
    assert [r["cells"] for r in out["rows"]] == [[], ["x"]]


def test_empty_matching_table_still_wins():
    page = "<table><tr><td>a</td></tr><tr><td>b</td></tr></table><table class='table-striped'></table>"
    out = parse_listing(page)
    assert out["matched_by"] == "class" and out["n_tr"] == 0


def test_class_must_match_as_token():
    out = parse_listing('<table class="table-striped-x table"><tr><td>a</td></tr></table>')
    assert out["matched_by"] == "first"


def test_no_table_and_missing_page():
    assert parse_listing("<div>Nenhum instrumento</div>")["matched_by"] == "none"
    assert parse_listing(None) == {"matched_by": "failed", "n_tr": 0, "rows": []}


def test_first_row_is_dropped_downstream_even_with_data():
    out = rows_of("<table><tr><td>1</td></tr><tr><td>2</td></tr></table>")
    assert [r["cells"] for r in out] == [["1"], ["2"]]


def test_th_is_not_a_cell():
    row = rows_of("<table><tr><th>x</th><td>a</td><td>b</td></tr></table>")[0]
    assert row["n_cells"] == 2


def test_nested_table_adds_rows_and_shifts_cells():
    page = (
        "<table><tr><th>h</th></tr>"
        "<tr><td>id</td><td></td><td><table><tr><td>15/12/2015</td></tr></table></td>"
        "<td>26/11/2015</td><td>01/11/2015</td><td>30/10/2017</td><td>partes</td></tr></table>"
    )
    rows = rows_of(page)
    assert len(rows) == 3
    outer, nested = rows[1], rows[2]
    assert outer["n_cells"] == 8
    assert outer["cells"][2] == "15/12/2015" and outer["cells"][3] == "15/12/2015"
    assert outer["cells"][4] == "26/11/2015"
    assert nested["cells"] == ["15/12/2015"]


def test_text_rules():
    row = rows_of("<table><tr><td> A <br> B </td><td>&nbsp;São &amp; Cia<!-- x --></td>"
                  "<td>Lute <!-- parte --> e Fe</td><td><script>x=1</script>ok<style>p{}</style></td><td></td></tr></table>")[0]
    assert row["cells"] == ["AB", "São & Cia", "Lutee Fe", "ok", ""]


def test_first_anchor_decides_the_link():
    row = rows_of('<table><tr><td><a>1</a><a href="/x">2</a></td></tr></table>')[0]
    assert row["cells"][0] == "12" and row["link"] is None
    row = rows_of('<table><tr><td><a href="/d?a=1&amp;b=2">x</a></td></tr></table>')[0]
    assert row["link"] == "/d?a=1&b=2"
    row = rows_of('<table><tr><td><a href="">x</a></td></tr></table>')[0]
    assert row["link"] == ""


def test_unclosed_cells_and_rows_close_implicitly():
    rows = rows_of("<table><tr><td>a<td>b<tr><td>c</table>")
    assert [r["cells"] for r in rows] == [["a", "b"], ["c"]]


cell_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp")), min_size=1, max_size=12
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(cell_text, min_size=1, max_size=9), min_size=0, max_size=6), st.booleans())
def test_parsing_undoes_rendering(table, with_link):
    body = []
    for cells in table:
        tds = []
        for i, text in enumerate(cells):
            inner = htmlmod.escape(text)
            if i == 0 and with_link:
                inner = f'<a href="/doc/{htmlmod.escape(text)}.pdf">{inner}</a>'
            tds.append(f"<td> {inner}\n</td>")
        body.append("<tr>" + "".join(tds) + "</tr>")
    page = '<html><body><table class="table table-striped"><tr><th>Id</th></tr>' + "".join(body) + "</table></body></html>"
    out = parse_listing(page)
    assert out["matched_by"] == "class"
    got = out["rows"][1:]
    assert [r["cells"] for r in got] == [[t.strip() for t in cells] for cells in table]
    if with_link:
        assert [r["link"] for r in got] == [f"/doc/{cells[0]}.pdf" for cells in table]


def test_pages_of_a_large_batch_are_parsed_in_small_parts():
    pages = ["<table><tr><td>a</td></tr></table>", None] * 300
    found = list(listing_udf().func(iter([pa.array(pages), pa.array([], pa.string())])))
    assert max(map(len, found)) <= 64
    assert [page for part in found for page in part.to_pylist()] == [parse_listing(page) for page in pages]
