"""Algorithms on the bipartite graph that connects users to the businesses they have reviewed."""
