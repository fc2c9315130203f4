"""Small input tables covering every kind of data quality issue. All data is synthetic, and much is deliberately corrupted."""

import random
from datetime import date

from tests.support import (
    make_capture,
    make_feed,
    make_file,
    make_return,
    make_csv,
    label,
    month,
    make_year_link,
)
from wardflow.schema import (
    ATTENDANCES,
    LEGACY_HEADERS,
    MEASURE_HEADERS,
    MEASURES,
    TEXT_HEADERS,
)

NUM_MONTHS = 40
LAST_MONTH = NUM_MONTHS - 1

_REGIONS = ["NORTH ", "NORTH", "SOUTH ", "Île ", None, "No current assignment"]
_INVALID_PERIOD_LABELS = [
    "",
    "TOTAL",
    "X-APR-2020",
    "X-APRIL-20",
    "X-APRIL-0999",
    "X-APRIL-20201",
    "X- APRIL-2020",
    "X-APRIL-2020 ",
    "X-APRIL-2020\n",
    "X-APRıL-2020",
    "X-APRIL-２０２０",
    "X-Y-APRIL-2020",
]


def _make_provider_series(rng: random.Random) -> list[dict]:
    """Generate long time series with level shifts, spikes, gaps, nulls, region changes, renames and revisions."""
    rows = []
    for provider in range(14):
        feed_id = 1 + provider % 3
        for period in range(
            rng.choice([0, 0, 5]), rng.choice([NUM_MONTHS, NUM_MONTHS, 30])
        ):
            if provider % 2 and rng.random() < 0.1:
                continue
            baseline = (
                100
                * (1 + provider % 4)
                * (3 if provider % 5 == 0 and period > 18 else 1)
            )
            for version in range(rng.choice([1, 1, 1, 2, 3]) if feed_id < 3 else 1):
                measures = {
                    name: rng.randrange(baseline // 8, baseline // 2)
                    for name in MEASURES
                }
                measures |= {
                    name: baseline * rng.choice([1] * 60 + [20]) for name in ATTENDANCES
                }
                measures |= {
                    name: rng.choice([None, 0, -3])
                    for name in MEASURES
                    if rng.random() < 0.06
                }
                rows.append(
                    make_return(
                        f"P{provider}",
                        period,
                        landed=rng.choice(
                            [
                                str(month(period + 1)),
                                str(month(period + 2)),
                                "2026-01-01",
                            ]
                        ),
                        feed_id=feed_id,
                        release_id=1000 * feed_id + 10 * period + version,
                        parent_org=_REGIONS[(provider + period // 25) % len(_REGIONS)],
                        org_name=f"NAME {provider + 3 * (period > 20 and provider < 6)}",
                        **measures,
                    )
                )
    return rows


def make_returns() -> list[dict]:
    null_measures = dict.fromkeys(MEASURES)
    rows = [
        *_make_provider_series(random.Random(1)),
        *(
            make_return(code, LAST_MONTH, attendances=7)
            for code in ("TOTAL", "Total ", " totAl", "\tTOTAL", "TOTALS", "", None)
        ),
        make_return("TOTAL", "TOTAL", release_id=2, feed_id=8),
        *(make_return("BAD", text) for text in _INVALID_PERIOD_LABELS),
        *(
            make_return("SPELT", text)
            for text in ("-april-2020", "X-April-2020-R", "X-APRIL-2020-", None, None)
        ),
        make_return("UNDATED", None),
        make_return("p1", LAST_MONTH, org_name=None, parent_org=None),
        make_return(" P1", LAST_MONTH, org_name="  name 1 ", feed_id=2),
        make_return(
            "y", LAST_MONTH, org_name="SAME LABEL[x", attendances_over_4hrs_type_1=None
        ),
        make_return(
            "x[y", LAST_MONTH, org_name="SAME LABEL", emergency_admissions_other=None
        ),
        make_return("ASTRAL", LAST_MONTH, org_name="\U0001f3e5"),
        make_return("LIGATURE", LAST_MONTH, org_name="ﬁ"),
        make_return("LEGACY", 0, attendances=None, legacy_ae_attendances_type_1=40),
        make_return("LEGACY", 1, attendances=0, legacy_ae_attendances_type_1=40),
        make_return("LEGACY", LAST_MONTH, **null_measures),
        make_return("BOOKED", LAST_MONTH, attendances=0, ae_attendances_booked_other=5),
        make_return("IDLE", LAST_MONTH, attendances=0),
        make_return("BLANK", 3, **null_measures),
        make_return("WAKES", 1, attendances=0),
        make_return("WAKES", None, attendances=0),
        make_return("WAKES", 2, landed="2026-02-01"),
        make_return("CANCELS", 1, attendances=50),
        make_return("CANCELS", 2, attendances=-50, landed="2026-02-01"),
        make_return("NEW", LAST_MONTH, landed="2026-03-01 23:59:59.999999", feed_id=9),
    ]
    return rows + [row for row in rows[:-20:11] if row["feed_id"] != 3]


def make_short_returns() -> list[dict]:
    """Return the ``make_returns`` rows without the middle months of the long series, for write-heavy tests."""
    excluded_labels = {label(month(period)) for period in range(4, LAST_MONTH - 1)}
    return [row for row in make_returns() if row["period_label"] not in excluded_labels]


def files() -> list[dict]:
    current_columns = [*TEXT_HEADERS, *MEASURE_HEADERS]
    legacy_columns = [*TEXT_HEADERS, *LEGACY_HEADERS]
    short_header = "Period,Org Code,A&E attendances Type 1"
    april_csv = make_csv(
        current_columns,
        make_return("P1", 0),
        make_return("Q", 0, org_name='A, "B"'),
        make_return("TOTAL", "TOTAL"),
    )
    raw_counts = [
        "-",
        "n/a",
        "12.5",
        '"1,204"',
        '"12"',
        '""',
        "",
        " 1",
        "+1",
        "-0",
        "007",
        "٣",
        "9" * 16,
        "9" * 19,
    ]
    malformed_lines = [
        'a"b,c,1',
        '"a"b,c,1',
        '"a,c,1',
        "a,b",
        "a,b,1,2",
        "footnote",
        ",,",
        " ",
    ]
    return [
        make_file(april_csv, "april.csv"),
        make_file(
            "\ufeff" + april_csv.replace("\n", "\r\n"),
            "april (1).csv",
            landed="2026-04-01",
        ),
        make_file(april_csv, "may.CSV"),
        make_file(april_csv, "april.csv.bak"),
        make_file(
            make_csv(
                legacy_columns, make_return("P2", 1, legacy_ae_attendances_type_1=5)
            ),
            landed="2020-01-01",
        ),
        make_file(
            make_csv(
                ["period_label", *current_columns[:0:-1]], make_return("P2", 2)
            ).upper(),
            "cut.csv",
        ),
        make_file(
            make_csv(
                current_columns,
                make_return("Total", "Total"),
                make_return("P3", 3),
                make_return("P3", 3, admissions=1),
            )
        ),
        make_file(
            make_csv(
                current_columns,
                make_return("P4", 4),
                make_return("P4", None),
                make_return(None, 4),
                make_return("P4", "soon"),
            )
        ),
        make_file(
            "\n".join(
                [
                    short_header,
                    *(
                        f"{label(month(5))},C{n},{count}"
                        for n, count in enumerate(raw_counts)
                    ),
                ]
            )
        ),
        make_file(
            "\n".join(
                [short_header, f"{label(month(6))},P5,1", "", *malformed_lines, ""]
            )
        ),
        make_file(
            f'{short_header},"Org Code",,Rate,É\n{label(month(7))},FIRST,1,SECOND,x,1.5,\n',
            feed_id=2,
        ),
        make_file(f"{short_header}\n{label(month(8))}-R,P6,1\r", feed_id=2),
        make_file(f'Period,Org "Code\n{label(month(9))},P6\n', feed_id=2),
        make_file(f"Period,Org name\n{label(month(9))},P6\n", feed_id=2),
        make_file(april_csv, feed_id=7),
        *(
            make_file(text)
            for text in (
                "",
                "\ufeff",
                "\n\n",
                short_header,
                "<html>\n<p>Not found</p>\n</html>",
            )
        ),
    ]


def make_feeds() -> list[dict]:
    return [
        make_feed(1, from_year=2020, to_year=2022),
        make_feed(2, from_year=2030, all_years=True),
        make_feed(3, from_year=0, to_year=0),
        make_feed(4, from_year=2021, to_year=2020),
        make_feed(5, from_year=9997, to_year=2**31 - 1),
        make_feed(6, index_url="https://silent.example/"),
    ]


def pages() -> list[dict]:
    base_url = "https://stats.example/ae/"
    index_html = f"""<a href="old/{make_year_link(2020)}">superseded</a> <A HREF='{make_year_link(2020)}'></A>
        <a\nclass=y href=/ae/{make_year_link(2021)}>x</a> <!-- <a href="{make_year_link(2024)}"> --> <a href="about#top">"""
    html_by_path = {
        "": index_html,
        make_year_link(
            2020
        ): """<a href="april.csv"><a href="../may.CSV"><a href="//mirror.example/june.csv">
            <a href="./june.csv"><a href="a&amp;b.csv"><a href="no.csv?x=1"><a data-href="no.csv"><a href="cut.csv">""",
        make_year_link(
            2021
        ): '<a href="june.csv"><a href="/empty.csv"><script>"<a href="no.csv">"</script><a href="../">',
        "about": '<a href="archive"><a href="about"><a href="dead">',
        "archive": '<a href="hidden.csv"><a href="about"><a href="blank">',
        "blank": None,
        "orphan": '<a href="about">',
    }
    return [
        *(
            make_capture(base_url + path, html, feed_id=feed_id)
            for path, html in html_by_path.items()
            for feed_id in range(1, 6)
        ),
        make_capture(
            base_url, f'<a href="{make_year_link(2019)}">', fetched="2025-01-01"
        ),
        make_capture(
            base_url,
            f'<a href="{make_year_link(2025)}">',
            fetched="2026-06-01",
            http_status=503,
        ),
        make_capture("https://silent.example/", None, feed_id=6, http_status=404),
    ]


def make_responses() -> list[dict]:
    year_url = f"https://stats.example/ae/{make_year_link(2020)}"
    june_csv = make_csv(list(TEXT_HEADERS), make_return("É", 2))
    return [
        make_capture(f"{year_url}june.csv", june_csv[:20]),
        make_capture(f"{year_url}june.csv", "\ufeff" + june_csv),
        make_capture(
            f"{year_url}june.csv", "Try later", fetched="2026-06-01", http_status=503
        ),
        make_capture(f"{year_url}cut.csv", june_csv),
        make_capture(f"{year_url}a&b.csv", june_csv, feed_id=2),
        make_capture("https://stats.example/ae/may.CSV", june_csv),
        make_capture("https://stats.example/empty.csv", None),
    ]


def make_dashboard_states() -> list[dict]:
    trusts = [
        "NAME 7[P7]",
        "NAME 7[P7]",
        "NAME 0[P0]",
        "NAME 3[P0]",
        "[p1]",
        "SAME LABEL[x[y]",
        "nobody",
        None,
    ]
    filter_states = [
        {},
        {"regions": [], "trusts": []},
        {"regions": [None]},
        {"regions": ["NORTH ", "NORTH ", "north", "No current assignment", None]},
        {"trusts": trusts},
        {"trusts": trusts, "regions": ["NORTH ", None]},
        {"from_date": date(2021, 1, 15), "until_date": month(LAST_MONTH)},
        {"from_date": month(9), "until_date": month(3)},
        *(
            {"picked_month": month(LAST_MONTH), "picked_in": chart}
            for chart in ("admissions", "percentages", "other", None)
        ),
        *(
            {"picked_month": selected_month, "picked_in": "admissions"}
            for selected_month in (month(3), None)
        ),
    ]
    return [
        {"state_id": state_id, **state} for state_id, state in enumerate(filter_states)
    ]


def tables() -> dict[str, list[dict]]:
    return {
        "ae_returns": make_returns(),
        "feeds": make_feeds(),
        "landed_files": files(),
        "site_pages": pages(),
        "site_files": make_responses(),
        "dashboard_states": make_dashboard_states(),
    }
