"""Every job over one small made-up capture, against rows written out by hand.

The capture has an instrument seen under two ids (A/1 and A_1), one whose year
moved (C/1), one that vanished (B/1), failed and stale pages, shared, failed
and missing documents, and one run that was recorded as request attempts.
All ids, parties, company numbers and documents are invented for the test.
"""

import datetime as dt
import hashlib
import json

import pytest

from labourlake.jobs import archive, catalog, crawl, documents, extraction, history, streams
from labourlake.schemas import INSTRUMENT_COLUMNS, TABLE_SCHEMAS
from labourlake.sources.tables import listing_pages

ORIGIN = "https://www3.example.gov"
ONE, TWO, ERROR_PAGE = b"%PDF-one", b"%PDF-two!", b" \n<html>erro</html>"
LEGACY = b"%PDF-legacy"


def sha(data):
    return hashlib.sha256(data).hexdigest()


def day(text):
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def at(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def listed(id_, dates, parties, link=None):
    first = id_ if link is None else f'<a href="{link}">{id_}</a>'
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in [first, "", *dates, parties]) + "</tr>"


def page(*rows, css="table table-striped"):
    return f'<table class="{css}"><tr><th>Id</th></tr>{"".join(rows)}</table>'


Y2023 = ("01/01/2023", "31/12/2023")
FIRST = page(
    listed("A/1", ("05/03/2023", "01/03/2023", *Y2023), "Sind X e Emp Y 11.111.111/0001-11", "/d/1.pdf"),
    listed("B/1", ("10/03/2023", "20/03/2023", "01/02/2023", "30/04/2023"), "São Z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11"),
    "<tr><td>short</td><td>row</td></tr>",
)
THIRD = page(listed("C/1", ("n/d", "31/02/2023", "01/06/2023", "01/05/2023"), "Sind C", "doc/3.pdf"))
STALE = page(listed("D/1", ("05/03/2023", "01/03/2023", *Y2023), "Sind D", "/d/1.pdf"))
ACT = page(listed("E/1", ("01/02/2022", "01/02/2022", "", "31/12/2022"), "Sind E", "//cdn.example.net/5.pdf"))
UNKNOWN = page(listed("F/1", ("", "", "01/01/2020", "05/03/2021 10:30"), "Sind F", ""), css="other")
REVISED = page(
    listed("A/1", ("05/03/2023", "01/03/2023", *Y2023), "Sind X", "/d/1.pdf"),
    listed("A_1", ("06/03/2023", "01/03/2023", *Y2023), "Emp Y 22.222.222/0001-22", "https://files.example.org/a.pdf"),
    listed("C/1", ("07/03/2022", "01/03/2022", "01/03/2022", "31/03/2024"), "Sind C", "/d/3.pdf"),
    listed("G/1", ("09/03/2023", "01/03/2023", "15/03/2023", "10/03/2024"), "Sind G", "/d/7.pdf"),
)
ATTEMPTED = page(listed("H/1", ("01/02/2024", "01/02/2024", "01/02/2024", "31/12/2024"), "Sind H", "/d/8.pdf"))
JAN, FEB, MAR = at("2024-01-01 08:00:00"), at("2024-02-01 08:00:00"), at("2024-03-01 10:00:00")

OLD_FIELDS = {"data_assinatura": "", "vigencia_inicio": "", "vigencia_fim": "", "partes": "Sind Ú", "fonte": "MEDIADOR"}


def metadata(**fields):
    return json.dumps({**OLD_FIELDS, **fields}, ensure_ascii=False, indent=2).encode()


OLD_FILES = {
    "SC/2021/CCT/L_1/metadata.json": metadata(id_mediador="L/1", tipo="CCT", uf="SC", ano="2021", data_registro="01/01/2021", link_pdf="/l", coletado_em="2022-01-01T10:00:00.5"),
    "SC/2021/CCT/L_1/instrumento.pdf": LEGACY,
    "SC/2021/CCT/L_1/instrumento.sha256": sha(LEGACY).encode(),
    "SC/2021/CCT/L_1/instrumento.html": "<p>é</p>".encode(),
    "SC/2021/CCT/L_1/instrumento.pdf.part": b"rest",
    "SP/n/d/ACT/M_1/metadata.json": metadata(id_mediador="M/1", tipo="ACT", uf="SP", ano="n/d", data_registro="n/d", link_pdf=None, coletado_em="2022-01-02T10:00:00"),
    "SC/2023/CCT/A_1/metadata.json": metadata(id_mediador="A/1", tipo="CCT", uf="SC", ano="2023", data_registro="05/03/2023", link_pdf="/d", coletado_em="2023-04-01T10:00:00"),
    "SC/2023/CCT/bad/metadata.json": b"{ torn",
}

TABLES = {
    "states": [("SC", 0), ("SP", 1)],
    "instrument_types": [("1", "CCT"), ("2", "ACT"), ("3", "ADITIVO")],
    "runs": [
        (1, JAN, JAN, "01/01/2010", "31/12/2023", 4, 1.0),
        (2, FEB, None, "01/01/2010", "31/01/2024", 4, 1.0),
        (3, MAR, MAR, "01/01/2010", "29/02/2024", 4, 1.0),
        (4, at("2024-03-10 09:00:00"), None, "01/01/2010", "05/03/2023", 4, 1.0),
    ],
    "listing_pages": [
        (1, "SC", "1", 1, JAN, FIRST),
        (1, "SC", "1", 1, JAN, FIRST),
        (1, "SC", "1", 2, JAN, None),
        (1, "SC", "1", 3, JAN, THIRD),
        (1, "SC", "1", 4, JAN, page()),
        (1, "SC", "1", 5, JAN, STALE),
        (1, "SC", "2", 1, JAN, ACT),
        (1, "SP", "4", 1, JAN, UNKNOWN),
        (1, "SP", "4", 2, JAN, "<p>Sistema em manutenção</p>"),
        (2, "SC", "1", 1, FEB, REVISED),
        (2, "SC", "1", 2, FEB, page()),
    ],
    "fetch_log": [
        (3, "SC", "1", 1, 1, at("2024-03-01 10:00:00"), 500, None),
        (3, "SC", "1", 1, 1, at("2024-03-01 10:00:00"), 500, None),
        (3, "SC", "1", 1, 2, at("2024-03-01 10:14:59"), 200, ATTEMPTED),
        (3, "SC", "1", 2, 1, at("2024-03-01 10:15:00"), None, None),
        (3, "SC", "1", 2, 2, at("2024-03-01 10:16:00"), 503, "busy"),
        (3, "SC", "1", 2, 3, at("2024-03-01 10:17:00"), 500, None),
        (3, "SC", "1", 2, 4, at("2024-03-01 11:00:00"), 200, STALE),
        # A shard of a run that has listing pages for other shards.
        (2, "SC", "3", 1, 1, at("2024-02-01 08:20:00"), 500, None),
    ],
    "blobs": [
        (1, f"{ORIGIN}/d/1.pdf", 200, ONE),
        (1, f"{ORIGIN}//cdn.example.net/5.pdf", 200, ERROR_PAGE),
        (2, f"{ORIGIN}/d/1.pdf", 200, TWO),
        (2, f"{ORIGIN}/d/1.pdf", 200, TWO),
        (2, f"{ORIGIN}/d/3.pdf", 200, TWO),
        (2, "https://files.example.org/a.pdf", 404, b"<html>"),
    ],
    "legacy_archive": [(path, JAN, len(data), data) for path, data in OLD_FILES.items()],
}


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("capture"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def instrument(uf, ano, tipo, id_, dates, parties, link, seen, place, status, document=None, n_seen=1):
    data = (sha(document), len(document)) if document else (None, None)
    return (uf, ano, tipo, id_.replace("/", "_"), id_, *dates, parties, link, "MEDIADOR", seen, *place, status, *data, n_seen)


A = instrument("SC", "2023", "CCT", "A_1", ("06/03/2023", "01/03/2023", *Y2023), "Emp Y 22.222.222/0001-22", "https://files.example.org/a.pdf", FEB, (2, 1, 2), "fetch_error", TWO, 3)
SC_CONVENTIONS = [
    A,
    instrument("SC", "2023", "CCT", "B/1", ("10/03/2023", "20/03/2023", "01/02/2023", "30/04/2023"), "São Z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11", None, JAN, (1, 1, 2), "no_link"),
    instrument("SC", "n/d", "CCT", "C/1", ("n/d", "31/02/2023", "01/06/2023", "01/05/2023"), "Sind C", "doc/3.pdf", JAN, (1, 3, 1), "bad_url"),
    instrument("SC", "2022", "CCT", "C/1", ("07/03/2022", "01/03/2022", "01/03/2022", "31/03/2024"), "Sind C", "/d/3.pdf", FEB, (2, 1, 3), "ok", TWO),
    instrument("SC", "2023", "CCT", "G/1", ("09/03/2023", "01/03/2023", "15/03/2023", "10/03/2024"), "Sind G", "/d/7.pdf", FEB, (2, 1, 4), "not_captured"),
]
INSTRUMENTS = [
    *SC_CONVENTIONS,
    instrument("SC", "2022", "ACT", "E/1", ("01/02/2022", "01/02/2022", "", "31/12/2022"), "Sind E", "//cdn.example.net/5.pdf", JAN, (1, 1, 1), "ok", ERROR_PAGE),
    instrument("SP", "0000", "DESCONHECIDO", "F/1", ("", "", "01/01/2020", "05/03/2021 10:30"), "Sind F", "", JAN, (1, 1, 1), "no_link"),
]
H = instrument("SC", "2024", "CCT", "H/1", ("01/02/2024", "01/02/2024", "01/02/2024", "31/12/2024"), "Sind H", "/d/8.pdf", at("2024-03-01 10:14:59"), (3, 1, 1), "not_captured")
MIGRATED = [
    (*A[:-1], 4),
    *INSTRUMENTS[1:],
    instrument("SC", "2021", "CCT", "L/1", ("01/01/2021", "", "", ""), "Sind Ú", "/l", at("2022-01-01 10:00:00").replace(microsecond=500_000), (None, None, None), "ok", LEGACY),
    instrument("SP", "n/d", "ACT", "M/1", ("n/d", "", "", ""), "Sind Ú", None, at("2022-01-02 10:00:00"), (None, None, None), "no_link"),
]

KEY_A, KEY_B, KEY_G = ("SC", "2023", "CCT", "A_1"), ("SC", "2023", "CCT", "B_1"), ("SC", "2023", "CCT", "G_1")
KEY_C, OLD_KEY_C = ("SC", "2022", "CCT", "C_1"), ("SC", "n/d", "CCT", "C_1")
KEY_E, KEY_F = ("SC", "2022", "ACT", "E_1"), ("SP", "0000", "DESCONHECIDO", "F_1")

MONTHS = {
    **{day(f"2022-{m:02}-01"): 1 for m in range(3, 13)},
    **{day(f"2023-{m:02}-01"): n for m, n in enumerate([2, 3, 4, 4, 3, 3, 3, 3, 3, 3, 3, 3], 1)},
    **{day(f"2024-{m:02}-01"): 2 for m in (1, 2, 3)},
}

SAVED = {(1, "SC", "1"): 3, (1, "SC", "2"): 1, (1, "SP", "4"): 1, (2, "SC", "1"): 4}
GRID = [(run, uf, code) for run in (1, 2) for uf in ("SC", "SP") for code in "123"]


def seen(run, uf, code, pagina, row_idx, key, id_, html, url, status, document=None):
    uf_, ano, tipo, safe_id = key
    return (run, uf, code, pagina, row_idx, id_, tipo, ano, safe_id, "/".join(key), sha(html.encode()), url, status, sha(document) if document else None, JAN if run == 1 else FEB)


OBSERVATIONS = [
    seen(1, "SC", "1", 1, 1, KEY_A, "A/1", FIRST, f"{ORIGIN}/d/1.pdf", "ok", ONE),
    seen(1, "SC", "1", 1, 2, KEY_B, "B/1", FIRST, None, "no_link"),
    seen(1, "SC", "1", 3, 1, OLD_KEY_C, "C/1", THIRD, "doc/3.pdf", "bad_url"),
    seen(1, "SC", "2", 1, 1, KEY_E, "E/1", ACT, f"{ORIGIN}//cdn.example.net/5.pdf", "ok", ERROR_PAGE),
    seen(1, "SP", "4", 1, 1, KEY_F, "F/1", UNKNOWN, None, "no_link"),
    seen(2, "SC", "1", 1, 1, KEY_A, "A/1", REVISED, f"{ORIGIN}/d/1.pdf", "ok", TWO),
    seen(2, "SC", "1", 1, 2, KEY_A, "A_1", REVISED, "https://files.example.org/a.pdf", "fetch_error"),
    seen(2, "SC", "1", 1, 3, KEY_C, "C/1", REVISED, f"{ORIGIN}/d/3.pdf", "ok", TWO),
    seen(2, "SC", "1", 1, 4, KEY_G, "G/1", REVISED, f"{ORIGIN}/d/7.pdf", "not_captured"),
]

# Every row of seven cells, on any page: place, id, dates, parties, raw link and request code's label.
LISTED = [
    ((1, "SC", "1", 1, 1), "A/1", ("05/03/2023", "01/03/2023", *Y2023), "Sind X e Emp Y 11.111.111/0001-11", "/d/1.pdf", "CCT"),
    ((1, "SC", "1", 1, 2), "B/1", ("10/03/2023", "20/03/2023", "01/02/2023", "30/04/2023"), "São Z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11", None, "CCT"),
    ((1, "SC", "1", 3, 1), "C/1", ("n/d", "31/02/2023", "01/06/2023", "01/05/2023"), "Sind C", "doc/3.pdf", "CCT"),
    ((1, "SC", "1", 5, 1), "D/1", ("05/03/2023", "01/03/2023", *Y2023), "Sind D", "/d/1.pdf", "CCT"),
    ((1, "SC", "2", 1, 1), "E/1", ("01/02/2022", "01/02/2022", "", "31/12/2022"), "Sind E", "//cdn.example.net/5.pdf", "ACT"),
    ((1, "SP", "4", 1, 1), "F/1", ("", "", "01/01/2020", "05/03/2021 10:30"), "Sind F", "", "DESCONHECIDO"),
    ((2, "SC", "1", 1, 1), "A/1", ("05/03/2023", "01/03/2023", *Y2023), "Sind X", "/d/1.pdf", "CCT"),
    ((2, "SC", "1", 1, 2), "A_1", ("06/03/2023", "01/03/2023", *Y2023), "Emp Y 22.222.222/0001-22", "https://files.example.org/a.pdf", "CCT"),
    ((2, "SC", "1", 1, 3), "C/1", ("07/03/2022", "01/03/2022", "01/03/2022", "31/03/2024"), "Sind C", "/d/3.pdf", "CCT"),
    ((2, "SC", "1", 1, 4), "G/1", ("09/03/2023", "01/03/2023", "15/03/2023", "10/03/2024"), "Sind G", "/d/7.pdf", "CCT"),
]
YEARS = {"A/1": "2023", "B/1": "2023", "C/1": "n/d", "D/1": "2023", "E/1": "2022", "F/1": "0000", "A_1": "2023", "G/1": "2023"}


def year(place, id_):
    return "2022" if (place[0], id_) == (2, "C/1") else YEARS[id_]


def captured(place):
    return JAN if place[0] == 1 else FEB


# Records before their shard's end, with the page they stand on and the document's address.
KEPT = list(zip([row for row in LISTED if row[1] != "D/1"], [FIRST, FIRST, THIRD, ACT, UNKNOWN, *[REVISED] * 4], [o[11] for o in OBSERVATIONS]))

STRUCTURED = [
    (*KEY_A, day("2023-03-06"), day("2023-01-01"), day("2023-12-31"), ["Emp Y 22.222.222/0001-22"], ["22222222000122"], True),
    (*KEY_B, day("2023-03-10"), day("2023-02-01"), day("2023-04-30"), ["São Z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11"], ["11111111000111"], False),
    (*KEY_C, day("2022-03-07"), day("2022-03-01"), day("2024-03-31"), ["Sind C"], [], True),
    (*KEY_G, day("2023-03-09"), day("2023-03-15"), day("2024-03-10"), ["Sind G"], [], False),
]

EXPECTED = {
    extraction.result_tables: [
        (1, "SC", "1", 1, "class", 4), (1, "SC", "1", 2, "failed", 0), (1, "SC", "1", 3, "class", 2), (1, "SC", "1", 4, "class", 1),
        (1, "SC", "1", 5, "class", 2), (1, "SC", "2", 1, "class", 2), (1, "SP", "4", 1, "first", 2), (1, "SP", "4", 2, "none", 0),
        (2, "SC", "1", 1, "class", 5), (2, "SC", "1", 2, "class", 1),
    ],
    extraction.table_rows: [*[(*place, 7) for place, *_ in LISTED], (1, "SC", "1", 1, 3, 2)],
    extraction.valid_rows: [(*place, 7) for place, *_ in LISTED],
    extraction.cell_texts: [
        (*place, i, text) for place, id_, dates, parties, _, _ in LISTED for i, text in enumerate([id_, "", *dates, parties])
    ],
    extraction.document_links: [(*place, link) for place, *_, link, _ in LISTED],
    extraction.instrument_fields: [(*place, id_, *dates, parties, link) for place, id_, dates, parties, link, _ in LISTED],
    extraction.type_labels: [(*place, tipo) for place, *_, tipo in LISTED],
    extraction.enrich_records: [(*place, tipo, year(place, id_), "MEDIADOR", captured(place)) for place, id_, *_, tipo in LISTED],
    extraction.pagination_cutoff: [
        (1, "SC", "1", 1, False, 2, 4), (1, "SC", "1", 2, True, 0, 4), (1, "SC", "1", 3, False, 1, 4),
        (1, "SC", "2", 1, False, 1, None), (1, "SP", "4", 1, False, 1, 2), (2, "SC", "1", 1, False, 4, 2),
    ],
    extraction.parsed_records: [
        (*place, id_, tipo, *dates, parties, link, year(place, id_), "MEDIADOR", captured(place), sha(html.encode()))
        for (place, id_, dates, parties, link, tipo), html, _ in KEPT
    ],
    documents.resolve_links: [(*place, link, url) for (place, *_, link, _), _, url in KEPT],
    documents.document_as_of: [
        (*place, url, *{f"{ORIGIN}/d/1.pdf": [(1, sha(ONE), 8), (2, sha(TWO), 9)][place[0] - 1], f"{ORIGIN}/d/3.pdf": (2, sha(TWO), 9),
                        f"{ORIGIN}//cdn.example.net/5.pdf": (1, sha(ERROR_PAGE), 19)}.get(url, (None, None, None)))
        for (place, *_), _, url in KEPT
    ],
    catalog.party_split: [
        (*KEY_A, 0, "Emp Y 22.222.222/0001-22"), (*KEY_B, 0, "São Z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11"),
        (*OLD_KEY_C, 0, "Sind C"), (*KEY_C, 0, "Sind C"), (*KEY_E, 0, "Sind E"), (*KEY_F, 0, "Sind F"), (*KEY_G, 0, "Sind G"),
    ],
    catalog.overlapping_agreements: [
        (*key, party, 0, 0) for key, party in [
            (KEY_A, "emp y 22.222.222/0001-22"), (KEY_B, "são z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11"),
            (KEY_C, "sind c"), (KEY_G, "sind g"),
        ]
    ],
    archive.structured_layer_build: STRUCTURED,
    archive.archive_difference: [
        (*KEY_A, "changed", ["data_assinatura", "data_registro", "document", "id_mediador", "link_pdf", "partes", "vigencia_fim", "vigencia_inicio"]),
        ("SC", "2021", "CCT", "L_1", "only_old", []), ("SP", "n/d", "ACT", "M_1", "only_old", []),
        *[(*key, "only_new", []) for key in (KEY_B, OLD_KEY_C, KEY_C, KEY_E, KEY_F, KEY_G)],
    ],
    crawl.run_overlap_sketches: [(1, 2, 5, 3, 1), (1, 3, 5, 1, 0), (2, 3, 3, 1, 0)],
    streams.incremental_shard_state: [
        (1, "SC", "1", 4, 3, 1, False), (1, "SC", "2", None, 1, 0, False), (1, "SP", "4", 2, 1, 0, True), (2, "SC", "1", 2, 4, 0, True),
    ],
    crawl.shard_totals: [(*shard, SAVED.get(shard, 0)) for shard in {*GRID, *SAVED}],
    crawl.page_progress: [
        (1, "SC", "1", 1, 2, 2), (1, "SC", "1", 2, 0, 2), (1, "SC", "1", 3, 1, 3),
        (1, "SC", "2", 1, 1, 1), (1, "SP", "4", 1, 1, 1), (2, "SC", "1", 1, 4, 4),
    ],
    crawl.failure_report: [
        (1, "SC", "1", "page_failed", 1), (1, "SC", "1", "bad_url", 1),
        (2, "SC", "1", "fetch_error", 1), (2, "SC", "1", "not_captured", 1),
    ],
    crawl.shard_stop_pages: [
        (1, "SC", "1", 4, True, 5, 1, 1, "header_only"), (1, "SC", "2", None, False, 1, 0, 0, None),
        (1, "SP", "4", 2, True, 2, 0, 0, "no_table"), (2, "SC", "1", 2, True, 2, 0, 0, "header_only"),
    ],
    crawl.resume_points: [(1, "SC", "2", 2, 0), (2, "SC", "3", 2, 1), (3, "SC", "1", 3, 1)],
    crawl.refetch_pages: [(1, "SC", "1", 2, "listing_pages"), (2, "SC", "3", 1, "fetch_log"), (3, "SC", "1", 2, "fetch_log")],
    crawl.refetch_documents: [(2, "https://files.example.org/a.pdf", "fetch_error", 1), (2, f"{ORIGIN}/d/7.pdf", "not_captured", 1)],
    crawl.layout_drift: [
        (1, "SC", "class", 5), (1, "SC", "failed", 1), (1, "SP", "first", 1), (1, "SP", "none", 1), (2, "SC", "class", 2),
    ],
    crawl.link_kinds: [
        (1, "root", 1), (1, "none", 1), (1, "relative", 1), (1, "protocol_relative", 1), (1, "empty", 1), (2, "root", 3), (2, "absolute", 1),
    ],
    crawl.run_summary: [
        (1, JAN, False, 3, 5, 1, 5, 2), (2, FEB, True, 1, 1, 0, 4, 2), (3, MAR, False, 1, 2, 1, 1, 0),
        (4, at("2024-03-10 09:00:00"), True, 0, 0, 0, 0, 0),
    ],
    extraction.instrument_group_counts: [
        (1, "SC", "2023", "CCT", 2, 1), (1, "SC", "n/d", "CCT", 1, 1), (1, "SC", "2022", "ACT", 1, 1),
        (1, "SP", "0000", "DESCONHECIDO", 1, 1), (2, "SC", "2023", "CCT", 3, 3), (2, "SC", "2022", "CCT", 1, 1),
    ],
    catalog.typed_instruments: [
        (*KEY_A, day("2023-03-06"), day("2023-03-01"), day("2023-01-01"), day("2023-12-31"), 0, False, False),
        (*KEY_B, day("2023-03-10"), day("2023-03-20"), day("2023-02-01"), day("2023-04-30"), 0, False, True),
        (*OLD_KEY_C, None, None, day("2023-06-01"), day("2023-05-01"), 2, True, None),
        (*KEY_C, day("2022-03-07"), day("2022-03-01"), day("2022-03-01"), day("2024-03-31"), 0, False, False),
        (*KEY_E, day("2022-02-01"), day("2022-02-01"), None, day("2022-12-31"), 1, None, False),
        (*KEY_F, None, None, day("2020-01-01"), None, 3, None, None),
        (*KEY_G, day("2023-03-09"), day("2023-03-01"), day("2023-03-15"), day("2024-03-10"), 0, False, False),
    ],
    catalog.registration_window: [
        (1, "SC", "1", 1, 1, "A/1", day("2023-03-05")), (1, "SC", "2", 1, 1, "E/1", day("2022-02-01")),
        (2, "SC", "1", 1, 1, "A/1", day("2023-03-05")), (2, "SC", "1", 1, 3, "C/1", day("2022-03-07")),
    ],
    catalog.active_instruments_by_month: [(month, "SC", "CCT", n) for month, n in MONTHS.items()],
    catalog.expiring_instruments: [(*KEY_C, "C/1", day("2024-03-31"), 21), (*KEY_G, "G/1", day("2024-03-10"), 0)],
    catalog.registration_lag_stats: [("SC", "CCT", 4, -10, 5, 8, 8), ("SC", "ACT", 1, 0, 0, 0, 0)],
    catalog.coverage_rollup: [
        ("total", None, None, None, 7, 3, 3 / 7), ("uf", "SC", None, None, 6, 3, 0.5), ("uf", "SP", None, None, 1, 0, 0.0),
        ("uf_tipo", "SC", "CCT", None, 5, 2, 0.4), ("uf_tipo", "SC", "ACT", None, 1, 1, 1.0),
        ("uf_tipo", "SP", "DESCONHECIDO", None, 1, 0, 0.0), ("uf_tipo_ano", "SC", "CCT", "2023", 3, 1, 1 / 3),
        ("uf_tipo_ano", "SC", "CCT", "2022", 1, 1, 1.0), ("uf_tipo_ano", "SC", "CCT", "n/d", 1, 0, 0.0),
        ("uf_tipo_ano", "SC", "ACT", "2022", 1, 1, 1.0), ("uf_tipo_ano", "SP", "DESCONHECIDO", "0000", 1, 0, 0.0),
    ],
    catalog.cnpj_index: [("22222222000122", *KEY_A, 1), ("11111111000111", *KEY_B, 2)],
    catalog.instruments_by_cnpj: [("22222222000122", *KEY_A, "A_1", *Y2023), ("11111111000111", *KEY_B, "B/1", "01/02/2023", "30/04/2023")],
    catalog.approx_distinct_instruments: [("SC", "CCT", 5), ("SC", "ACT", 1), ("SP", "DESCONHECIDO", 1)],
    catalog.document_size_quantiles: [("CCT", 9, 9, 9), ("ACT", 19, 19, 19)],
    history.metadata_changes: [
        (*KEY_A, 2, 1, "id_mediador", "A/1", "A_1"), (*KEY_A, 2, 1, "data_registro", "05/03/2023", "06/03/2023"),
        (*KEY_A, 2, 1, "partes", "Sind X e Emp Y 11.111.111/0001-11", "Emp Y 22.222.222/0001-22"),
        (*KEY_A, 2, 1, "link_pdf", "/d/1.pdf", "https://files.example.org/a.pdf"),
    ],
    history.new_instruments_per_run: [(1, "SC", "CCT", 3, 3), (1, "SC", "ACT", 1, 1), (1, "SP", "DESCONHECIDO", 1, 1), (2, "SC", "CCT", 3, 2)],
    history.vanished_instruments: [(*KEY_B, 1, 2), (*OLD_KEY_C, 1, 2)],
    history.id_collisions: [(*KEY_A, ["A/1", "A_1"], 2)],
    history.year_moved_instruments: [("SC", "CCT", "C/1", ["2022", "n/d"], "2022")],
    history.document_versions: [(*KEY_A, 2, sha(ONE), sha(TWO)), (*KEY_C, 1, sha(TWO), sha(TWO)), (*KEY_E, 1, sha(ERROR_PAGE), sha(ERROR_PAGE))],
    history.shared_documents: [(sha(TWO), 2, 9, 1)],
    history.orphan_documents: [(sha(ONE), 8, 1)],
    history.suspect_documents: [(sha(ERROR_PAGE), 19, True, 1)],
    documents.merge_instruments: INSTRUMENTS,
    archive.instrument_sink: INSTRUMENTS,
    archive.page_snapshot_sink: [(sha(h.encode()), h, n) for h, n in [(FIRST, 2), (THIRD, 1), (ACT, 1), (UNKNOWN, 1), (REVISED, 4)]],
    archive.document_sink: [(sha(ONE), 8, ONE, 1), (sha(TWO), 9, TWO, 2), (sha(ERROR_PAGE), 19, ERROR_PAGE, 1)],
    archive.observations_log: OBSERVATIONS,
    archive.ingest_archive: INSTRUMENTS,
    archive.ingest_single_shard: SC_CONVENTIONS,
    archive.ingest_fetch_log_run: [H],
    archive.incremental_run_merge: INSTRUMENTS,
    archive.archive_scan: [
        ("SC/2021/CCT/L_1", "L/1", "CCT", "01/01/2021", "", "", "", "Sind Ú", "/l", "SC", "2021", "MEDIADOR", at("2022-01-01 10:00:00").replace(microsecond=500_000), "<p>é</p>", LEGACY, sha(LEGACY)),
        ("SP/n/d/ACT/M_1", "M/1", "ACT", "n/d", "", "", "", "Sind Ú", None, "SP", "n/d", "MEDIADOR", at("2022-01-02 10:00:00"), None, None, None),
        ("SC/2023/CCT/A_1", "A/1", "CCT", "05/03/2023", "", "", "", "Sind Ú", "/d", "SC", "2023", "MEDIADOR", at("2023-04-01 10:00:00"), None, None, None),
    ],
    archive.checksum_audit: [("SC/2021/CCT/L_1", "ok", sha(LEGACY), sha(LEGACY))],
    archive.migrate_legacy_archive: MIGRATED,
    streams.stream_shard_progress: [(1, "SC", "1", 5, 1, 4), (1, "SC", "2", 1, 0, 1), (1, "SP", "4", 2, 0, 1), (2, "SC", "1", 2, 0, 4)],
    streams.stream_ingest_archive: INSTRUMENTS,
    streams.fetch_error_windows: [
        (3, at("2024-03-01 10:00:00"), 2, 1, 0.5), (3, at("2024-03-01 10:15:00"), 3, 3, 1.0),
        (3, at("2024-03-01 11:00:00"), 1, 0, 0.0), (2, at("2024-02-01 08:15:00"), 1, 1, 1.0),
    ],
}


def plain(rows):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, capture, job):
    assert plain(job(spark, capture).collect()) == plain(EXPECTED[job])


def test_instruments_by_given_company_numbers(spark, capture):
    found = catalog.instruments_by_cnpj(spark, capture, ["22222222/0001-22", "11.111.111/0001-11", "12"], "sc")
    assert {r["cnpj"] for r in found.collect()} == {"22222222000122", "11111111000111"}
    assert catalog.instruments_by_cnpj(spark, capture, ["22222222000122"], "SP").isEmpty()


def test_metadata_json_lines(spark, capture):
    found = {r["safe_id"] + r["ano"]: r["json"] for r in archive.metadata_json(spark, capture).collect()}
    assert len(found) == len(INSTRUMENTS)
    assert found["B_12023"] == (
        '{"id_mediador":"B/1","tipo":"CCT","data_registro":"10/03/2023","data_assinatura":"20/03/2023",'
        '"vigencia_inicio":"01/02/2023","vigencia_fim":"30/04/2023",'
        '"partes":"São Z 11.111.111/0001-11, 11.111.111/0001-11, 911.111.111/0001-11","link_pdf":null,'
        '"uf":"SC","ano":"2023","fonte":"MEDIADOR","coletado_em":"2024-01-01T08:00:00"}'
    )


def test_single_shard_rejects_unknown_type(spark, capture):
    with pytest.raises(ValueError):
        archive.ingest_single_shard(spark, capture, "SC", "4")


def test_instrument_columns(spark, capture):
    assert documents.merge_instruments(spark, capture).columns == INSTRUMENT_COLUMNS
