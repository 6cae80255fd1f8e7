"""Apply, save and load fitted preprocessors and classifiers."""
