"""Models trained on tweets: topics, audiences, recommendations and forecasts."""
