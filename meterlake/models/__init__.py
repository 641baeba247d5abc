"""Models trained on trip data.

Each model aggregates the trips in one pass into a weighted summary of bounded size, trains on that summary, and
scores trips without a shuffle. No model is trained on a sample.
"""
