"""Graph analyses of the parent, blocking and duplicate links between tickets."""
