"""Generate a small synthetic league with deliberately dirty data for the tests."""

import json
import random

from panelcast.football import MODELS, POSITION_FEATURES, POSITIONS, STATUS_CODES
from panelcast.sources.schemas import BOX_SCORE
from tests.support import (
    make_stat_line,
    make_schedule_listing,
    make_past_run,
    make_publish_time,
    report,
    make_season_file,
)

TEAMS = ["AAA", "BBB", "ÇÇÇ", "D,D", "aaa", "EEE "]
NAMES = [
    None,
    "",
    " padded ",
    'Jo "Zip" Ñu',
    "Last, First",
    "back\\slash",
    "two\nlines",
    "#1",
]
STATUSES = [*STATUS_CODES, None, "", "out", " Out"]
INVALID_NUMBERS = [None, float("nan"), float("inf"), float("-inf")]

# Tight ends stay below the 100 training rows that a position needs. The last two seasons and the
# last three positions are filtered out when the jobs load the data.
ROSTER = {"QB": 7, "RB": 8, "WR": 12, "TE": 2, "K": 1, "qb": 1, None: 1}
WEEKS_PLAYED = {2021: 10, 2022: 10, 2023: 10, 2024: 12, 2025: 3, 2009: 1, 2026: 1}


def generate_dirty_league(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    stats = _generate_stat_lines(rng)
    tables = {
        "weekly_stats": stats,
        "schedules": _generate_schedule_listings(rng),
        "injuries": _generate_injury_reports(rng, stats),
        "past_forecasts": _generate_forecasts(rng, stats),
    }
    for rows in tables.values():
        rows.extend(rng.sample(rows, len(rows) // 20))
        rng.shuffle(rows)
    return tables | {
        "past_runs": _generate_past_runs(rng),
        "season_files": _generate_season_files(rng),
    }


def _maybe_corrupt_value(rng: random.Random, value: float) -> float | None:
    return rng.choice(INVALID_NUMBERS) if rng.random() < 0.06 else float(value)


def _generate_stat_lines(rng: random.Random) -> list[dict]:
    def generate_row(
        player_id: str | None,
        position: str | None,
        skill: float,
        season: int,
        week: int,
    ):
        stats = {
            name: _maybe_corrupt_value(rng, rng.randrange(int(skill)))
            for name in BOX_SCORE
        }
        return make_stat_line(
            player_id,
            season,
            week,
            _maybe_corrupt_value(rng, int(rng.gauss(skill, 3) * 50) / 50),
            position=position,
            player_name=rng.choice(NAMES),
            recent_team=rng.choice([TEAMS[int(skill * 7) % 6]] * 12 + ["FA", None]),
            opponent_team=rng.choice([*TEAMS, None]),
            snap_pct=_maybe_corrupt_value(rng, rng.random()),
            target_share=_maybe_corrupt_value(rng, rng.random()),
            note=rng.choice([None] * 20 + ['a "long"\r\nnote, ' * 400]),
            updated_at=make_publish_time(
                season, week, rng.choice([0, 0, 0, 0, 2, 900])
            ),
            **stats,
        )

    rows = []
    positions = [position for position, count in ROSTER.items() for _ in range(count)]
    for index, position in enumerate(positions):
        player_id, skill = f"{'Ppé～😀'[index % 5]}{index}", rng.uniform(3, 22)
        for season, num_weeks in WEEKS_PLAYED.items():
            for week in range(1, num_weeks + 1):
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                    reported_position = rng.choice([position] * 30 + ["WR", "K"])
                    reported_id = rng.choice([player_id] * 60 + [None])
                    rows.append(
                        generate_row(
                            reported_id, reported_position, skill, season, week
                        )
                    )
    # Simulate data skew: one player-week key holds a quarter of all rows.
    return rows + [generate_row("hot", "RB", 9, 2023, 4) for _ in range(len(rows) // 3)]


def _generate_schedule_listings(rng: random.Random) -> list[dict]:
    rows = []
    for season in WEEKS_PLAYED:
        for week in range(1, 11):
            teams = rng.sample(TEAMS, rng.choice([4, 6, 6]))
            for home, away in zip(teams[::2], teams[1::2]):
                relisted_matchup = rng.choice(
                    [(home, away), (away, home), (home, None), (home, home)]
                )
                for matchup in [(home, away), relisted_matchup][
                    : rng.choice([1, 1, 2])
                ]:
                    details = {
                        "game_type": rng.choice(["REG"] * 25 + ["reg", "POST", None]),
                        "spread_line": _maybe_corrupt_value(
                            rng, rng.randrange(-14, 14) / 2
                        ),
                        "total_line": _maybe_corrupt_value(
                            rng, rng.randrange(70, 110) / 2
                        ),
                        "updated_at": make_publish_time(
                            season, week, rng.choice([-3, -1])
                        ),
                    }
                    rows.append(
                        make_schedule_listing(season, week, *matchup, **details)
                    )
    return rows


def _generate_injury_reports(rng: random.Random, stats: list[dict]) -> list[dict]:
    return [
        report(
            row["player_id"], row["season"], row["week"] + rng.choice([0, 0, 1]), status
        )
        for row in rng.sample(stats, 500)
        for status in rng.sample(STATUSES, rng.choice([1, 2]))
    ]


def _generate_forecasts(rng: random.Random, stats: list[dict]) -> list[dict]:
    def make_forecast(
        row: dict, model: str, actual: float | None, predicted: float | None
    ) -> dict:
        player_week = {
            name: row[name] for name in ("player_id", "player_name", "season", "week")
        }
        labels = {"position": row["position"] or "", "model": model}
        return player_week | labels | {"actual": actual, "predicted": predicted}

    eligible_stats = [row for row in stats if row["season"] in (2021, 2023)]
    rows = [
        make_forecast(
            row,
            model,
            row["fantasy_points_ppr"],
            _maybe_corrupt_value(rng, rng.gauss(9, 6)),
        )
        for row in rng.sample(eligible_stats, 400)
        for model in [*MODELS, 'Néw "model"']
    ]
    qb_row = next(row for row in eligible_stats if row["position"] == "QB")
    small_groups = [
        ("single", 3.0, 4.0),
        *[("perfect", 5.0, 5.0), ("flat", 5.0, 6.0)] * 3,
    ]
    return rows + [make_forecast(qb_row, *case) for case in small_groups]


def _generate_past_runs(rng: random.Random) -> list[dict]:
    def sample_subset(names) -> list[str]:
        return rng.sample(
            list(names), rng.choice([0, 2, len(names), len(names), len(names)])
        )

    def generate_run(run_id: int) -> dict:
        metric_names = [
            "mae",
            "rmse",
            "r2",
            "relative_mae",
            "cv_mae_mean",
            "cv_mae_std",
            "other",
        ]
        metrics = {
            position: {
                model: {
                    name: rng.choice([None, 4.1, 4.2, 4.3, 5])
                    for name in sample_subset(metric_names)
                }
                for model in sample_subset([*MODELS, "Lasso"])
            }
            for position in sample_subset([*POSITIONS, "K"])
        }
        weights = rng.choice([[0.0], [None, 0.0, 0.125, 0.25, 0.5]])
        importances = {
            position: {
                name: rng.choice(weights)
                for name in sample_subset(POSITION_FEATURES["RB"])
            }
            for position in sample_subset([*POSITIONS, "K"])
        }
        payloads = [
            json.dumps(doc, indent=rng.choice([None, 2]))
            for doc in (metrics, importances)
        ]
        return make_past_run(
            run_id, *(rng.choice([text] * 8 + [text[:-1], None]) for text in payloads)
        )

    return [generate_run(run_id) for run_id in range(40)]


def _generate_season_files(rng: random.Random) -> list[dict]:
    numeric_values = ["0", "1", "2", "7", "-3", "12.5"] * 6 + [
        "",
        "NA",
        "NaN",
        "1e3",
        " 4",
        ".5",
        '"8"',
    ]
    values_by_column = {
        "season": ["2020", "2021"] * 9 + ["", "20200", "20.0"],
        "week": [str(week) for week in range(1, 15)] + ["x", "٣"],
        "position": [*POSITIONS, "K", ""],
        "player_name": [
            "Al",
            '"Last, First"',
            '"Jo ""Zip"" Ñu"',
            "5'11\"",
            '""',
            " pad ",
            '"open',
        ],
        "game_type": ["REG", "REG", "POST", ""],
        "report_status": ["Out", "Questionable", " out", ""],
        **dict.fromkeys(["player_id", "gsis_id"], ["A", "B", "C", "D", ""]),
        **dict.fromkeys(["recent_team", "home_team", "away_team"], ["X", "Y", "Z", ""]),
    }
    headers = {
        "weekly": [
            "player_id",
            "player_name",
            "position",
            "recent_team",
            "mood",
            *BOX_SCORE,
        ],
        "schedules": [
            "game_type",
            "home_team",
            "away_team",
            "spread_line",
            "total_line",
        ],
        "injuries": ["gsis_id", "player_id", "report_status"],
        "weather": ["wind"],
    }

    def generate_csv(feed: str) -> str:
        header = [
            "season",
            "week",
            *(name for name in headers[feed] if rng.random() < 0.93),
        ]
        rng.shuffle(header)
        value_pools = [values_by_column.get(name, numeric_values) for name in header]
        lines = [",".join(map(rng.choice, value_pools)) for _ in range(40)]
        lines += ["", lines[0], lines[1] + ",extra"]
        rng.shuffle(lines)
        return rng.choice(["\n", "\r\n"]).join([",".join(header), *lines])

    invalid_bodies = [
        None,
        "",
        "<html>Not available</html>",
        "season,player_id\n2020,A",
        "\nweek,season\n",
    ]
    bodies = [
        (feed, text)
        for feed in headers
        for text in [*invalid_bodies, *map(generate_csv, [feed] * 6)]
    ]
    return [
        make_season_file(file_id, *entry, 2020 + file_id % 2)
        for file_id, entry in enumerate(bodies)
    ]
