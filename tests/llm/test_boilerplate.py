"""Test boilerplate removal based on the number of distinct sites each line appears on."""

from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support.frames import assert_same_rows, collect_rows
from wakeline.llm.boilerplate import remove_boilerplate


def test_removes_only_lines_meeting_min_sites(any_scale):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (n, f"menu\n\nown {n}\nalmost", f"\nown {n}\nalmost", "ab"[n % 2])
        for n in range(50)
    ]
    cases += [
        (50, " menu\t\r\n", "", ""),
        (None, "almost\nmenu\nMenu", "almost\nMenu", None),
    ]
    cases += [(51, "menu", "", "a")] * 2 + [
        (52, long_text.replace("\n", "\nmenu\n"), long_text, "a")
    ]
    cases += [(doc_id, text, text, source) for doc_id, text, source in edge_case_rows()]
    input_df = make_documents_df(
        any_scale, [(n, text, source) for n, text, _, source in cases]
    )
    input_df = input_df.withColumn("n_chars", lit(None).cast("long"))

    cleaned_df = remove_boilerplate(input_df, min_sites=3)
    assert cleaned_df.columns == input_df.columns
    expected = [
        (n, text, source, text and len(text), "theirs") for n, _, text, source in cases
    ]
    expected = [(*row[:3], 0 if row[3] == "" else row[3], row[4]) for row in expected]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "source", "n_chars", "lines"), expected
    )


def test_site_counts_near_high_threshold_are_classified_exactly(spark):
    site_counts = [1000, *range(1990, 2011), 3000]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if (site + 100 * n) % 3000 < n),
            str(site),
        )
        for site in range(3000)
    ]
    rows = [(site, f"{text}\nown {site}", source) for site, text, source in rows]
    cleaned_df = remove_boilerplate(make_documents_df(spark, rows), min_sites=2000)
    remaining_lines = {
        line
        for (text,) in collect_rows(cleaned_df.select("text"))
        for line in text.splitlines()
    }
    assert remaining_lines == {f"on {n}" for n in site_counts if n < 2000} | {
        f"own {n}" for n in range(3000)
    }


def test_removes_only_boilerplate_from_cross_site_duplicates(any_scale):
    rows = [(n, "menu\nstory\nending", f"site {n}") for n in range(20)]
    rows += [(20, "story\nanother ending", "site 0"), (21, "menu\nstory\nending", None)]
    rows += [(n, f"menu\nown {n}", f"site {n}") for n in range(30, 34)]
    cleaned_df = remove_boilerplate(make_documents_df(any_scale, rows))
    expected = [(n, text.removeprefix("menu\n")) for n, text, _ in rows]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_removes_boilerplate_when_every_page_is_mirrored(spark):
    rows = [
        (n, f"menu\nown {n}", site)
        for n in range(40)
        for site in ("a mirror", f"site {n}")
    ]
    cleaned_df = remove_boilerplate(make_documents_df(spark, rows))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(n, f"own {n}") for n, *_ in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(remove_boilerplate(make_documents_df(spark, [])))
