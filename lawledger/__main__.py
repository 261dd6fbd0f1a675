from lawledger.cli import main

raise SystemExit(main())
