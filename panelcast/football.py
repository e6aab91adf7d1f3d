"""Football domain constants: positions, seasons, scoring, injury codes and feature lists."""

POSITIONS = ("QB", "RB", "WR", "TE")
SEASONS = range(2010, 2026)
HOLDOUT_SEASON = 2024

TARGET = "fantasy_points_ppr"
PLAYER_WEEK_KEY = ("player_id", "season", "week")
TIME_ORDER = ("season", "week", "player_id")

RIDGE, KNN, TREE, FOREST = MODELS = ("Ridge", "KNN", "Decision Tree", "Random Forest")
MIN_TRAINING_ROWS = 100
CV_FOLDS = 5

# Points per unit of each stat under points-per-reception scoring.
PPR_WEIGHTS = {
    "receptions": 1.0,
    "receiving_yards": 0.1,
    "receiving_tds": 6.0,
    "rushing_yards": 0.1,
    "rushing_tds": 6.0,
    "passing_yards": 0.04,
    "passing_tds": 4.0,
    "interceptions": -2.0,
}

# Ordinal encoding of injury report statuses, from ruled out to healthy.
STATUS_CODES = {
    "Out": 0,
    "Doubtful": 1,
    "Questionable": 2,
    "Limited": 3,
    "Full": 4,
    "Full Participation in Practice": 4,
}
HEALTHY = 4

# Model inputs for each position, in feature vector order.
COMMON_FEATURES = (
    "rolling_avg_pts_1",
    "rolling_avg_pts_3",
    "rolling_avg_pts_5",
    "season_avg_pts",
    "opp_def_fp_roll4",
    "implied_team_total",
    "vegas_total",
    "home",
    "snap_pct",
    "injury_encoded",
)
PASSER_FEATURES = (
    "passing_yards_roll3",
    "completion_pct_roll3",
    "ypa_roll3",
    "comp_pct_season_avg",
    "attempts_season_avg",
    "td_rate",
    "int_rate",
    "scramble_threat",
)
RUSHER_FEATURES = (
    "rushing_yards_roll3",
    "carries_roll3",
    "rec_yards_roll3",
    "receptions_roll3",
    "td_rate",
)
RECEIVER_FEATURES = (
    "receptions_roll3",
    "rec_yards_roll3",
    "targets_roll3",
    "target_share_roll3",
    "td_rate",
)
POSITION_FEATURES = {
    "QB": COMMON_FEATURES + PASSER_FEATURES,
    "RB": COMMON_FEATURES + RUSHER_FEATURES,
    "WR": COMMON_FEATURES + RECEIVER_FEATURES,
    "TE": COMMON_FEATURES + RECEIVER_FEATURES,
}
FEATURES = tuple(
    dict.fromkeys(name for names in POSITION_FEATURES.values() for name in names)
)

# Lookback means that also serve as naive baseline forecasts, keyed by report label.
LOOKBACKS = {
    "1 Game": "rolling_avg_pts_1",
    "3 Games": "rolling_avg_pts_3",
    "5 Games": "rolling_avg_pts_5",
    "Season Avg": "season_avg_pts",
}
