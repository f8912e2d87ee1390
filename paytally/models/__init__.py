"""Models for planning and review. They are fitted on the cluster; only parameters are collected."""
