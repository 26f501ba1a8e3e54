"""Models trained on transcripts: topics, themes, speaker roles and error rates."""
