"""The four regressors, and the time-ordered experiments that train and test them."""
