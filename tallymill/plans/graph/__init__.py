"""Citation graph analytics: triangles, community detection, centrality and link prediction."""
