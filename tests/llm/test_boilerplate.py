import random
from collections import Counter

from paytally.llm.boilerplate import remove_boilerplate, url_host
from tests.llm.corpus import column, table
from tests.support import assert_distributed


def make_pages(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return table(spark, "doc_id long, source string, text string", rows_with_ids)


def test_detects_boilerplate_per_site(spark):
    small_site = [
        (f"https://WWW.small.example/{n}", f"Menu\nstory {n}\n\n Menu\r")
        for n in range(2)
    ]
    small_site += [("http://small.example:80/last", "Menu"), ("no url", "Menu")]
    large_site = [
        (f"https://large.example/{n}", "Menu" if n < 3 else f"page {n}")
        for n in range(6)
    ]
    cleaned = remove_boilerplate(
        make_pages(spark, small_site + large_site), url_host("source"), max_ratio=0.5
    )
    assert_distributed(cleaned)
    rows = [(row.text, row.n_removed) for row in sorted(cleaned.collect())]
    assert rows[:4] == [("story 0\n", 2), ("story 1\n", 2), ("", 1), ("Menu", 0)]
    assert rows[4:] == [
        (text, 0) for _, text in large_site
    ], "exactly the ratio does not exceed it"


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(5)
    lines = ["", " ", "a", "a ", "A", "é", *map(str, range(30))]
    texts = [
        None,
        "",
        *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)),
    ]
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, "", "x"]), text)
        for text in texts * 2
    ]
    docs = table(spark, "doc_id long, source string, text string", rows + rows[:9])
    extra_columns = ["1 AS page", "2 AS removed", "3 AS key_hash"]
    cleaned = remove_boilerplate(
        docs.selectExpr("*", *extra_columns, "4 AS n_removed"), max_ratio=0.2
    )

    def build_expected_row(doc_id, site, text):
        site_pages = [
            page_text or ""
            for _, source, page_text in rows + rows[:9]
            if source == site
        ]
        line_counts = Counter(
            line
            for page in site_pages
            for line in set(map(str.strip, page.split("\n")))
            if line
        )
        input_lines = text.split("\n") if text else []
        output_lines = [
            line
            for line in input_lines
            if line_counts[line.strip()] / len(site_pages) <= 0.2
        ]
        return (
            doc_id,
            site,
            text and "\n".join(output_lines),
            1,
            2,
            3,
            len(input_lines) - len(output_lines),
        )

    assert Counter(cleaned.collect()) == Counter(
        build_expected_row(*row) for row in rows + rows[:9]
    )


def test_count_copies_once_handles_duplicate_and_long_pages(spark):
    unique_lines = list(map(str, range(100_000)))
    texts = [*["copied\nfooter"] * 10, "other\nfooter", "\nfooter\n".join(unique_lines)]
    cleaned = remove_boilerplate(
        make_pages(spark, [("s", text) for text in texts]), count_copies_once=True
    )
    assert column(cleaned, "text") == [
        *["copied"] * 10,
        "other",
        "\n".join(unique_lines),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_pages(spark, [])).collect() == []
