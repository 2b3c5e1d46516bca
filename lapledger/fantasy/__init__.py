"""Fantasy game analytics: driver picks, lineups, transfers and market mispricing."""
