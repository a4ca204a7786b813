"""Match our quotes to similar requests on the comparison site."""
