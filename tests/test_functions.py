"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timezone

from hitmill.functions import addresses, clock, text
from hitmill.functions.agent_parsers import make_parser_classifier, make_product_parser
from hitmill.functions.agents import COMMON_RULES, AgentRules
from hitmill.functions.headers import first_header, leading_integer
from hitmill.model import DAY, HALF_HOUR
from tests.support import at, evaluate_expression

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
CHROME = f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT} Chrome/96.0.4664.45 Safari/537.36"
IPHONE = f"Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) {WEBKIT}"


def assert_expression_results(
    spark, expression, cases: dict, sql_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, sql_type)))
        == cases
    )


def test_leading_integer(spark):
    cases = {
        **{
            "12": 12,
            "12abc": 12,
            " \t\r\n\f12": 12,
            "+4": 4,
            "-1.9": -1,
            "1e3": 1,
            "0" * 30 + "7": 7,
            "-0": 0,
        },
        **{"0x1A": 26, "-0X1ag": -26, "0x0": 0, "0x" + "0" * 30 + "f": 15, "00x1A": 0},
        **{
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
            hex(2**63 - 1): 2**63 - 1,
            hex(-(2**63)): -(2**63),
        },
        **dict.fromkeys([None, "", "abc", "0x", "0xg", "+", "- 1", "+-1", " 12", "١٢"]),
        **dict.fromkeys([str(2**63), hex(2**63), hex(2**64 - 1), hex(2**64), "9" * 25]),
    }
    assert_expression_results(spark, leading_integer, cases)


def test_first_header_ignores_only_ascii_case(spark):
    header_lists = [
        [("LINK", "a"), ("Link", "b")],
        [None, (None, "a"), ("Link ", "b"), ("LinK", "c"), ("link", "")],
        [("link", None), ("Link", "b")],
        [],
        None,
    ]
    sql_type = "array<struct<header_name string, header_value string>>"
    actual = evaluate_expression(
        spark, lambda headers: first_header(headers, "Link"), header_lists, sql_type
    )
    assert actual == ["a", "", None, None, None]


def test_media_type(spark):
    cases = {
        **{
            " \tText/HTML ; a=B": "text/html",
            "İ/X": "İ/x",
            "a/b\n": "a/b\n",
            " Not Defined": "not defined",
        },
        **dict.fromkeys([None, "", " ; a=b", "Not Defined"], "Not Defined"),
    }
    assert_expression_results(spark, text.media_type, cases)


def test_labels_are_truncated_after_13_code_points(spark):
    cases = {
        "Mobile Safari": "Mobile Safari",
        "Firefox Mobile": "Firefox Mobil...",
        "📎" * 14: "📎" * 13 + "...",
        "": "",
    }
    assert_expression_results(spark, text.short_label, cases)


def test_windows_are_start_inclusive_and_epoch_aligned(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    expected_starts = {
        at(minutes=30): at(minutes=30),
        at(minutes=30, microseconds=-1): at(),
        before_epoch: datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
    }
    assert_expression_results(
        spark,
        lambda time: clock.window_start(time, HALF_HOUR),
        expected_starts,
        "timestamp",
    )
    assert_expression_results(
        spark,
        lambda time: clock.window_end(time, 7 * DAY),
        {at(): at(days=3)},
        "timestamp",
    )
    assert_expression_results(
        spark,
        clock.utc_day,
        {at(): date(2024, 1, 1), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )


def test_utc_text_ignores_session_time_zone_dst_gap(spark):
    assert_expression_results(
        spark,
        clock.utc_text,
        {datetime(2024, 3, 10, 2, 30, 7, 9, timezone.utc): "2024-03-10 02:30:07"},
        "timestamp",
    )


def test_ipv4_number(spark):
    cases = {
        **{
            "0.0.0.0": 0,
            "1.2.3.4": 0x01020304,
            "::ffff:1.2.3.4": 0x01020304,
            "255.255.255.255": 2**32 - 1,
        },
        **dict.fromkeys(
            [
                None,
                "",
                "1.2.3",
                "1.2.3.4.5",
                "01.2.3.4",
                "1.2.3.256",
                "1.2.3.4\n",
                "::FFFF:1.2.3.4",
            ]
        ),
    }
    assert_expression_results(spark, addresses.ipv4_number, cases)


def test_ipv6_site(spark):
    cases = {
        **{
            "2001:DB8:00a::1": "2001:db8:a::/48",
            "2001:db8::7": "2001:db8:0::/48",
            "::": "0:0:0::/48",
        },
        **{
            "::2:3:4:5:6:7:8": "0:2:3::/48",
            "1::3:4:5:6:7:8": "1:0:3::/48",
            "1:2:3:4:5:6:7::": "1:2:3::/48",
        },
        **dict.fromkeys(
            [
                None,
                "",
                ":::",
                "1::2::3",
                "1:2:3:4::5:6:7:8",
                "1:2:3:4:5:6:7",
                "12345::",
                "::1.2.3.4",
            ]
        ),
    }
    assert_expression_results(spark, addresses.ipv6_site, cases)


def test_rules_classify_common_user_agents(spark, rules):
    cases = {
        CHROME: "Chrome",
        f"{CHROME} Edg/96.0.1054.29": "Edge",
        f"{CHROME} OPR/81.0.4196.60": "Opera",
        CHROME.replace(" Safari", " Mobile Safari"): "Chrome Mobile",
        CHROME.replace("Chrome/", "SamsungBrowser/15.0 Chrome/"): "Samsung Internet",
        f"{IPHONE} CriOS/96.0.4664.53 Mobile/15E148 Safari/604.1": "Chrome Mobile iOS",
        f"{IPHONE} Version/15.1 Mobile/15E148 Safari/604.1": "Mobile Safari",
        "Mozilla/5.0 (X11; Linux x86_64; rv:94.0) Gecko/20100101 Firefox/94.0": "Firefox",
        "Mozilla/5.0 (Android 12; Mobile; rv:94.0) Gecko/94.0 Firefox/94.0": "Firefox Mobile",
        "Mozilla/5.0 (Windows NT 10.0; Trident/7.0; rv:11.0) like Gecko": "IE",
        "Mozilla/5.0 (compatible; Googlebot/2.1)": "Googlebot",
        "Mobile\nFirefox/1": "Firefox",
        "x" * 100_000 + " Firefox/1": "Firefox",
        "curl/7.79.1": "curl",
        **dict.fromkeys(["", " curl/7", "chrome/96"], "Other"),
        **dict.fromkeys([None, "Not Defined"], "Not Defined"),
    }
    assert_expression_results(spark, rules, cases)
    assert_expression_results(spark, COMMON_RULES, cases)
    assert_expression_results(spark, make_parser_classifier(rules.as_parser()), cases)


def test_lowest_rank_takes_precedence_and_missing_agent_matches_no_rule(spark):
    rules = AgentRules([(9, ".", "Any"), (2, "b", "B")])
    assert_expression_results(
        spark, rules, {"ab": "B", "a": "Any", "": "Other", "Not Defined": "Not Defined"}
    )
    assert_expression_results(
        spark, rules.winning_rank, {"ab": 2, "a": 9, "": None, "Not Defined": None}
    )
    assert_expression_results(spark, rules.matching_ranks, {"ab": [2, 9], "": []})


def test_empty_rule_set_classifies_agents_as_other(spark):
    rules = AgentRules([])
    assert_expression_results(spark, rules, {"a": "Other", None: "Not Defined"})
    assert_expression_results(spark, rules.winning_rank, {"a": None})
    assert_expression_results(spark, rules.matching_ranks, {"a": []})


def test_supports_ten_thousand_rules(spark):
    columns = (
        "id AS rule_rank",
        "concat('v', id, ';') AS agent_regex",
        "concat('F', id) AS browser_family",
    )
    rules = AgentRules.from_table(spark.range(10_000).selectExpr(*columns))
    assert_expression_results(
        spark,
        rules,
        {
            "v9999;v7;": "F7",
            "v9999;v5000;": "F5000",
            "v;": "Other",
            None: "Not Defined",
        },
    )
    assert_expression_results(spark, rules.winning_rank, {"v9999;": 9999, "v;": None})
    assert_expression_results(
        spark, rules.matching_ranks, {"v9999;v7;v200;v199;": [7, 199, 200, 9999]}
    )


def test_parser_failure_returns_not_defined(spark):
    parser_results = {
        "known": "Family",
        "nameless": None,
        "Not Defined": "must not be asked",
    }
    cases = {
        "known": "Family",
        **dict.fromkeys(["raises", "nameless", "Not Defined", None], "Not Defined"),
    }
    assert_expression_results(
        spark, make_parser_classifier(lambda agent: parser_results[agent]), cases
    )


def test_product_parser_prefers_most_specific_product(spark):
    cases = {
        CHROME: "Chrome",
        f"{CHROME} Edg/96.0": "Edg",
        f"{IPHONE} Version/15.1 Mobile/15E148 Safari/604.1": "Safari",
        "Mozilla/5.0 (compatible; Madeupbot/2.1; +http://robots.example/4)": "Madeupbot",
        "Mozilla/5.0 (X11)": "Other",
        "no product": "Not Defined",
    }
    assert_expression_results(
        spark, make_parser_classifier(make_product_parser()), cases
    )
