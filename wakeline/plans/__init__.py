"""Query patterns shared by the operators, designed to keep tasks small under heavy key skew."""
