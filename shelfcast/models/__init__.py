"""Learners, the model store and the forecasting strategies built on them."""
