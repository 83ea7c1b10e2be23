SELECT * FROM {stack}
