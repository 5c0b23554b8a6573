"""Compare page extraction with Python's HTML parser, and the downstream checks with brute-force implementations."""

import math
import random
import re
from collections import defaultdict
from html.parser import HTMLParser
from statistics import fmean

from firstbell.plans import second_source
from tests.support import (
    NAN,
    assert_same_rows,
    load,
    to_records,
    report,
    get_stored_table,
)


class HtmlTableParser(HTMLParser):
    """Parse each table on a page into a list of rows, where each row is a list of cell texts."""

    def __init__(self, html: str):
        super().__init__()
        self.tables = []
        self.in_cell = False
        self.fragment = ""
        self.feed(html)

    def end_fragment(self):
        if self.in_cell:
            self.tables[-1][-1][-1] += self.fragment.strip()
        self.fragment = ""

    def handle_starttag(self, tag, attrs):
        self.end_fragment()
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag == "td":
            self.tables[-1][-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.end_fragment()
        self.in_cell &= tag != "td"

    def handle_comment(self, data):
        self.end_fragment()

    handle_pi = handle_comment

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.fragment += data


def parse_expected_rows(data_dir: str) -> list[tuple]:
    return [
        (page["page_id"], position, *cells, page["page_year"])
        for page in load(data_dir, "html_pages")
        for table in HtmlTableParser(page["html"] or "").tables[1:2]
        for position, cells in enumerate(table)
        if position > 0 and len(cells) == 3
    ]


def parse_percent(text: str) -> float | None:
    cleaned = re.sub(r"[,%\s]", "", text)
    return float(cleaned) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cleaned) else None


def make_page(*rows: tuple, year: int = 2021) -> dict:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return {
        "page_year": year,
        "html": f"<table></table><table><tr><th>Company</th></tr>{body}</table>",
    }


def test_sample_pages_match_html_parser(spark, large_dir):
    assert_same_rows(
        second_source.ingest_performance_pages(spark, large_dir),
        parse_expected_rows(large_dir),
    )


def test_fuzzed_markup_matches_html_parser(spark, tables):
    # Synthetic fragments chosen to break a naive parser.
    fragments = [
        " A ",
        "b\n",
        "&nbsp;",
        "&amp;",
        "&#x27;",
        "&lt;td&gt;",
        "&percnt;",
        "R&D",
        "1 < 2",
        "<>",
        "वस्त्र",
        "<br>",
        "<B>",
        "</b>",
        '<img alt="a > b">',
        "<a title='<td>'>",
        "<track>",
        "<!-- </td><td> -->",
        "<!---->",
        "<span class=it's>",
        "<script>'</td></tr></table>'</script>",
        "<STYLE>td > b {}</Style >",
        "<?php ?>",
    ]
    rng = random.Random(11)

    def make_random_row() -> tuple:
        return tuple(
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            for _ in range(rng.choice((2, 3, 3, 4)))
        )

    pages = [make_page(*(make_random_row() for _ in range(20))) for _ in range(30)]
    pages += [
        {**page, "html": page["html"].replace("<tr><td>", "<TR class=x><Td\n>")}
        for page in pages[:5]
    ]
    pages.append(
        make_page(("x" * 300_000, "<i>y</i>" * 20_000, f'<a title="{"z" * 300_000}">z'))
    )
    data_dir = tables(html_pages=pages)
    assert_same_rows(
        second_source.ingest_performance_pages(spark, data_dir),
        parse_expected_rows(data_dir),
    )


def test_pages_without_data_are_reported_and_no_table_is_written(spark, tables, out):
    hidden_tables_html = "<table></table><!-- <table> --><script>'<table>'</script>"
    pages = [
        {"page_year": 2021, "html": html} for html in (None, "", hidden_tables_html)
    ] + [make_page(), make_page(("only", "two"))]

    assert second_source.ingest_performance_pages(
        spark, tables(html_pages=pages), out
    ).isEmpty()
    assert not get_stored_table(spark, out, "performance").is_written()
    problems = {row["page_id"]: row["problem"] for row in report(out, "unusable_pages")}
    assert problems == dict(
        enumerate(["no_second_table"] * 3 + ["no_data_rows"] * 2, start=1)
    )


def test_yearly_metrics_match_brute_force(spark, rough_dir):
    gains_by_year = defaultdict(list)
    for *_, listing_gain_text, current_gain_text, year in parse_expected_rows(
        rough_dir
    ):
        gains_by_year[year].append(
            (parse_percent(listing_gain_text), parse_percent(current_gain_text))
        )

    expected = []
    for year, pairs in gains_by_year.items():
        listing_gains, current_gains = (
            [gain for gain in gains if gain is not None]
            for gains in zip(*pairs, strict=True)
        )
        expected.append(
            (
                year,
                len(pairs),
                len(listing_gains),
                fmean(listing_gains),
                fmean(current_gains),
                100 * fmean(g > 0 for g in listing_gains),
            )
        )
    assert_same_rows(second_source.performance_by_year(spark, rough_dir), expected)


def normalize_company_name(name: str | None) -> str:
    return re.sub("(limited|ltd)$", "", re.sub("[^A-Za-z0-9]", "", name or "").lower())


def test_cross_check_matches_brute_force(spark, rough_dir):
    candidates = defaultdict(list)
    for row in load(rough_dir, "offerings"):
        if (
            row["day_gain"] is not None
            and not math.isnan(row["day_gain"])
            and normalize_company_name(row["company_name"])
        ):
            candidates[
                row["ipo_year"], normalize_company_name(row["company_name"])
            ].append((row["issue_seq"], row["day_gain"]))

    expected = []
    for page_id, position, company, gain_text, _, year in parse_expected_rows(
        rough_dir
    ):
        reported_gain = parse_percent(gain_text)
        issue_seq, stored_gain = min(
            candidates[year, normalize_company_name(company)], default=(None, None)
        )
        if issue_seq is None or reported_gain is None:
            verdict = "unmatched" if issue_seq is None else "no_figure"
        else:
            verdict = (
                "agrees" if abs(reported_gain - stored_gain) <= 0.006 else "differs"
            )
        expected.append(
            (page_id, position, reported_gain, issue_seq, stored_gain, verdict)
        )
    assert {row[-1] for row in expected} == {
        "unmatched",
        "no_figure",
        "agrees",
        "differs",
    }
    assert_same_rows(
        second_source.cross_check_listing_gains(spark, rough_dir), expected
    )


def test_fuzzy_matching_links_only_misspelled_names(spark, tables):
    stored_gains = [
        ("Northgale Realty Limited", 10.0),
        ("Seabrim Motors Limited", NAN),
        ("Seabrin Motors Limited", 5.0),
        ("Abc Limited", 1.0),
        ("Xya Limited", 2.0),
        ("Xyb Limited", 2.0),
    ]
    offerings = [
        {"company_name": name, "day_gain": gain, "ipo_year": 2021}
        for name, gain in stored_gains
    ]
    reported_gains = [
        ("Northgale Ralty Ltd", "10.00%"),
        ("Northgale Realty Ltd.New", "12%"),
        ("NORTHGALE REALTI LIMITED", "-"),
        ("Northgale Reallty LtdNew", "10%"),
        ("Northgale Realty Ltd", "10%"),
        ("Northgle Ralty Ltd", "10%"),
        ("Seabrim Motors Ltd", "5%"),
        ("Abd Limited", "1%"),
        ("Northgale Raelty Ltd", "10%"),
        ("Northgle Realtys Ltd", "10%"),
        ("Abd Limited", "7%"),
        ("Xyz Limited", "2%"),
    ]
    pages = [
        make_page(*((*row, "") for row in reported_gains)),
        make_page(("Northgale Ralty Ltd", "10%", ""), year=2020),
    ]

    links_df = second_source.link_company_spellings(
        spark, tables(offerings=offerings, html_pages=pages)
    )
    expected = [
        (1, 1, 1, "agrees"),
        (2, 1, 0, "differs"),
        (3, 1, 1, "no_figure"),
        (4, 1, 1, "agrees"),
        (8, 4, 1, "agrees"),
        (9, 1, 2, "agrees"),
    ]
    assert_same_rows(
        links_df.select("row_pos", "issue_seq", "edit_distance", "verdict"), expected
    )


def test_fuzzy_match_agreement_rate_is_comparable_to_exact_match_rate(spark, large_dir):
    def compute_agreement_rate(rows: list[dict]) -> float:
        return fmean(
            row["verdict"] == "agrees"
            for row in rows
            if row["verdict"] in ("agrees", "differs")
        )

    cross_check_rows = to_records(
        second_source.cross_check_listing_gains(spark, large_dir)
    )
    linked_rows = to_records(second_source.link_company_spellings(spark, large_dir))
    unmatched_keys = {
        (row["page_id"], row["row_pos"])
        for row in cross_check_rows
        if row["verdict"] == "unmatched"
    }
    linked_keys = [(row["page_id"], row["row_pos"]) for row in linked_rows]

    assert (
        len(linked_keys)
        == len(set(linked_keys) & unmatched_keys)
        > len(unmatched_keys) / 3
    )
    assert (
        compute_agreement_rate(linked_rows)
        > compute_agreement_rate(cross_check_rows) - 0.03
    )
