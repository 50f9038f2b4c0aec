"""DataFrame operators: relational building blocks, cleaning transforms, time
windows, model selection, stochastic training and reinforcement learning."""
