"""The warehouse plans: silver, gold, exploration, reports, trends, estimates, models, checks and loads."""
