"""Defaults shared by the analyses.

The project studies one league at a time over a short list of seasons.  Two
season lists are in use: list A for wins and squad strength, list B for goals.
The cohort of consistent players is taken over the seasons both lists share.
"""

DEFAULT_LEAGUE = 3001

# Season lists as the analyses use them (text compared exactly).
SEASONS_A = ("2011/2012", "2012/2013", "2014/2015", "2015/2016")
SEASONS_B = ("2011/2012", "2012/2013", "2013/2014", "2014/2015")
SEASONS_AB = tuple(s for s in SEASONS_A if s in SEASONS_B)

# Result labels, read from the home side: won, lost, drawn.
HOME_WIN = "Ganado"
HOME_LOSS = "Perdido"
DRAW = "Empate"

# Allowed work-rate values in the attribute snapshots.
WORK_RATES = ("low", "medium", "high")
