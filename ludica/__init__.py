"""ludica: Spark jobs for a catalogue of rated, tagged games.

Loads the catalogue's raw dumps, normalises them into one games table, keeps summary tables up to
date, and answers questions about mechanics, themes, credits, years, quality and popularity, user
ratings and query timings, all as DataFrame plans that scale with the input.
"""
