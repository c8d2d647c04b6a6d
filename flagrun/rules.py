"""Thresholds of the possession and report rules, in centiseconds or pixels."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Possession clean-up: ends closer than this are judged as one event.
    debounce_cs: int = 25
    # A hold at least this long is a long hold.
    long_hold_cs: int = 2000
    # A hold shorter than this is a flaccid grab (and a quick return if returned).
    flaccid_cs: int = 200
    # A handoff: the earlier hold is shorter than this ...
    handoff_hold_cs: int = 300
    # ... and the next grab follows the earlier end by less than this.
    handoff_gap_cs: int = 200
    # A handoff is good when the following hold lasts at least this.
    good_handoff_cs: int = 500
    # A return counts as key when its team captures less than this later.
    key_return_cs: int = 300
    # A return is "in base" within this radius (5.5 tiles of 40 px), inclusive.
    base_radius_px: int = 220
    # Tile edge in pixels and the tile codes of the two flags.
    tile_px: int = 40
    blue_flag_tile: int = 40
    red_flag_tile: int = 30
    # Eligible games have this time limit in minutes.
    time_limit_min: float = 8.0
    # A history match counts when its longest player time reaches this ...
    full_game_minutes: float = 8.0
    # ... or the capture gap is this mercy margin, or the score is tied.
    mercy_gap: int = 5
    # Ties are won by blue, as the published reports count them.
    tie_winner: str = "blue"


DEFAULT_RULES = Rules()
