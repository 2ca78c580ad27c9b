"""Default values for arguments shared by several jobs."""

from datetime import date

# Jobs never derive the as-of date from the system clock, so runs are reproducible.
AS_OF = date(2025, 6, 30)

# The borrowers' home economy and the baseline (unstressed) scenario.
HOME_ECONOMY = "home"
BASE_SCENARIO = "normal"

# Random seeds: one for sampling and training, one for stress shocks.
SEED = 42
SHOCK_SEED = 43
