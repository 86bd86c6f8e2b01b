"""Daily report jobs: facts, scorecards, cards, delivery and orchestration."""
