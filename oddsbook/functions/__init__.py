"""Column expressions shared by the jobs."""

from oddsbook.functions.columns import (
    display_date,
    epoch_ms_to_second,
    folder_of,
    file_of,
    instance_key,
    iso_to_utc_second,
    matches_team,
    micros_since_epoch,
    outcome,
    rate_text,
    team_side,
)
