"""Daily report: period figures, top performers, goal progress, daily hint, history and e-mail rendering."""
